"""Top-k rows per group, exact, in two rounds so a large group is split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    *,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    split_on: str | None = None,
    splits: int = 16,
) -> DataFrame:
    """Rows ranked 1..k per group by `order` (a total order), with `rank_col`.

    With `split_on`, each group is first cut into `splits` pieces by a hash of
    that column and only each piece's own top k survive to the final ranking,
    so the final window sees at most splits x k rows per group.
    """
    src = df
    if split_on is not None:
        piece = F.pmod(F.xxhash64(split_on), F.lit(splits))
        w1 = Window.partitionBy(*groups, piece).orderBy(*order)
        src = src.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*groups).orderBy(*order)
    return src.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
