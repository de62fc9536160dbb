"""Pick one row per key by an explicit order, with map-side combining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], earliest: bool = False) -> DataFrame:
    """One row per `keys`: the row greatest (or least) in `order`.

    Uses `max_by`/`min_by` aggregates, which Spark combines map-side, so a
    key with many rows never lands whole in one task.
    """
    values = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in values])
    ordering = F.struct(*_cols(order))
    pick = F.min_by if earliest else F.max_by
    out = df.groupBy(*keys).agg(pick(payload, ordering).alias("_row"))
    return out.select(*keys, *[F.col("_row").getField(c).alias(c) for c in values])


def drop_copies(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Remove rows landed twice: equal in `keys` (or in every column) means the same row."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()
