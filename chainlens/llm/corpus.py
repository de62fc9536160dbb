"""Shared steps of the text operators: per-text columns, written tables, text coding."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..session import run_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the session's shared folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs one step and no step is computed twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a missing text is empty."""
    return text.encode("utf-8", "replace") if text else b""


def add_text_columns(
    df: DataFrame,
    fields: Sequence[T.StructField],
    prepare: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    *,
    text: str = "text",
    keep: Sequence[str] | None = None,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Append columns computed from the whole text of each row.

    `prepare` runs once per task and returns the function that turns a list of
    texts into one value list per field.  `keep` names the input columns to
    return (all by default; leaving out the text spares its way back).  The
    values of the columns `beside` are passed to the function after the texts.  Input
    columns with the name of a new field are replaced.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*dict.fromkeys([*kept, text, *beside]))
    schema = T.StructType([source.schema[c] for c in kept] + list(fields))
    arrow = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                columns = compute(*(part.column(c).to_pylist() for c in (text, *beside)))
                made = [pa.array(c, kind) for c, kind in zip(columns, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, [*kept, *(f.name for f in fields)])

    return source.mapInArrow(run, schema)
