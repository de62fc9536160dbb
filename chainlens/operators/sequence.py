"""Ordered scans over long sequences without one task per key.

A window partitioned only by a key puts a hot key's whole history into one
task.  These operators partition by (key, bucket) instead, where the bucket
is a coarse function of the order column (a day, a block of offsets), and
carry the state that crosses bucket borders through a per-bucket summary
whose size is keys x buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def previous_value(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add `out`: the `value` of the previous row in `order` within `keys`.

    `bucket` must be non-decreasing in `order` (for example the day of a
    timestamp).  The first row of a key gets NULL.
    """
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order)
    b = b.withColumn("_rn", F.row_number().over(w)).withColumn("_lag", F.lag(value).over(w))
    last = b.groupBy(*keys, "_bk").agg(F.max_by(F.col(value), F.struct(*_cols(order))).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy("_bk")
    carry = last.withColumn("_carry", F.lag("_last").over(wb)).select(*keys, "_bk", "_carry")
    res = b.join(carry, on=[*keys, "_bk"], how="left")
    res = res.withColumn(out, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")))
    return res.drop("_bk", "_rn", "_lag", "_carry")


def prior_running_max(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: str,
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add `out`: the greatest `value` among rows of the same keys earlier in `order`."""
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in", F.max(value).over(w))
    bmax = b.groupBy(*keys, "_bk").agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = bmax.withColumn("_carry", F.max("_bmax").over(wb)).select(*keys, "_bk", "_carry")
    res = b.join(carry, on=[*keys, "_bk"], how="left")
    both = F.greatest("_in", "_carry")  # greatest skips NULLs
    return res.withColumn(out, both).drop("_bk", "_in", "_carry")


def running_total(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add `out`: the sum of `value` over rows of the same keys up to and including this one."""
    b = df.withColumn("_bk", bucket)
    w = Window.partitionBy(*keys, "_bk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_in", F.sum(value).over(w))
    tot = b.groupBy(*keys, "_bk").agg(F.sum(value).alias("_bt"))
    wb = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tot.withColumn("_carry", F.sum("_bt").over(wb)).select(*keys, "_bk", "_carry")
    res = b.join(carry, on=[*keys, "_bk"], how="left")
    return res.withColumn(out, F.col("_in") + F.coalesce(F.col("_carry"), F.lit(0))).drop("_bk", "_in", "_carry")
