"""Whether a coin's 24-hour change has foretold the 24 hours after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeutil import MICROS, micros
from ..operators.asof import asof_forward_within
from .prices import DAY_S, HOUR_S, coin_change_24h, spot_quotes


def outcomes(changes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Changes with `outcome`: the relative move to the coin's first quote 24 to 25 hours later; those without one are left out."""
    followed = asof_forward_within(
        changes,
        quotes.select("coin", "poll_id", micros("ts").alias("_us"), F.col("price").alias("next_price")),
        by=["coin"],
        left_time=micros("ts") + DAY_S * MICROS,
        right_time=F.col("_us"),
        tolerance=HOUR_S * MICROS,
        right_order=["poll_id"],
        right_values=["next_price"],
    )
    return followed.filter("next_price is not null").withColumn("outcome", F.col("next_price") / F.col("price") - 1)


def score(moves: DataFrame) -> DataFrame:
    """Per coin: how `performance` and `outcome` go together.  The correlation is NULL if either never varies."""
    before, after = F.col("performance"), F.col("outcome")
    varied = (F.min(before) < F.max(before)) & (F.min(after) < F.max(after))
    hit = ((before > 0) & (after > 0)) | ((before < 0) & (after < 0))
    return moves.groupBy("coin").agg(
        F.count("*").alias("n"),
        F.when(varied, F.corr(before, after)).alias("correlation"),
        F.avg(hit.cast("double")).alias("hit_rate"),
        F.avg(F.when(before > 0, after)).alias("outcome_after_rise"),
        F.avg(F.when(before < 0, after)).alias("outcome_after_fall"),
    )


def indicator_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every coin's past 24-hour changes in US dollars with what followed."""
    changes = coin_change_24h(spark, tables_dir).filter("currency = 'usd' and price > 0 and performance is not null")
    quotes = spot_quotes(spark, tables_dir).filter("currency = 'usd'")
    return score(outcomes(changes.select("coin", "ts", "price", "performance"), quotes))
