"""Fixed-width token matrices for training.

Documents are cut into pieces of at most a row's width without losing an id,
and packed by best fit in order of decreasing length; a segment tree over the
free room of open rows finds the tightest one.  A row then holds:

- `ids`: `width` token ids as little-endian binary (two bytes each, or four for
  a large vocabulary), filled up with the closing id
- `segments`: cumulative segment lengths, starting at 0, as attention kernels
  for variable lengths take them; the fill-up is not a segment
- `resets`: where position ids start again from 0, fill-up included
- `doc_ids`, `pieces`: what each segment holds

An empty table gives no rows; a missing text is the closing id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ..session import load_table
from .corpus import written
from .placement import OpenSequences, place
from .tokens import id_type, token_pieces, tokenizer_file

WIDTH = 2048


def plan(lengths: dict[int, int], width: int) -> OpenSequences:
    """Best-fit decreasing over all pieces, given as number per length."""
    rows = OpenSequences(width)
    for length in sorted(lengths, reverse=True):
        rows.best_fit(length, lengths[length])
    return rows


def assemble(width: int, size: int):
    """A function that joins pieces, sorted by row and offset, into whole rows."""
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = ["row_id", "ids", "segments", "resets", "pieces", "doc_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor()
        doc_kind, row, held = None, None, []  # pieces of the row at hand: doc, piece, length, ids

        def joined() -> tuple:
            ends = np.cumsum([0, *(h[2] for h in held)]).tolist()
            ids = b"".join(reader.decompress(h[3]) for h in held).ljust(width * size, b"\0")
            resets = ends if ends[-1] < width else ends[:-1]
            return row, ids, ends, resets, [h[1] for h in held], [h[0] for h in held]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), [*kinds, pa.list_(doc_kind)])], names
            )

        for batch in batches:
            doc_kind = batch.schema.field("doc_id").type
            done = []
            columns = (batch.column(c).to_pylist() for c in ("sequence_id", "doc_id", "piece", "length", "ids"))
            for sequence, *piece in zip(*columns):
                if sequence != row and held:
                    done.append(joined())
                    held = []
                row = sequence
                held.append(piece)
                if len(done) == 500:
                    yield batch_of(done)
                    done = []
            if done:
                yield batch_of(done)
        if held:
            yield batch_of([joined()])

    return run


def matrix(documents: DataFrame, vocabulary: str, width: int = WIDTH) -> DataFrame:
    """The packed rows of all documents.

    Ids travel compressed; a row's pieces, at most `width` of them, meet in one
    task and are joined as they stream by.
    """
    pieces = written(token_pieces(documents, vocabulary, width, with_ids=True), "token-ids")
    placed = place(pieces.select("doc_id", "piece", "length", "ids"), width, plan)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"row_id long, ids binary, segments array<int>, resets array<int>, pieces array<int>, doc_ids array<{kind}>"
    by_row = placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return by_row.mapInArrow(assemble(width, id_type(vocabulary).itemsize), schema)


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 tokens."""
    return matrix(load_table(spark, tables_dir, "documents"), tokenizer_file())
