"""Alerts on coins that stand far above or below their price a day earlier.

Quotes and history points land per batch and day.  A batch works out again only
the days that its quotes, or quotes a day after its history points, belong to:
each day's quotes become runs of the same side, and alerts are the runs of
neighbouring days joined together.  Late rows thus correct or withdraw alerts,
and the cost of a batch follows the days it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.sequence import previous_value, running_total
from ..plans.prices import DAY_S, HOUR_S, attach_baseline, change_columns
from ..session import run_folder
from ..sources import prices as P
from .jobs import land_by_day, landed_stream, replay_partitions, start_batches

QUOTES = "poll_id bigint, coin string, currency string, ts timestamp, price double, day date"
POINTS = "response_id bigint, seq int, coin string, currency string, ts timestamp, price double, day date"
RUNS = (
    "coin string, side string, poll_id bigint, started_at timestamp, last_at timestamp, n_quotes bigint, "
    "high double, low double, day date"
)


def day_runs(changes: DataFrame, threshold: float) -> DataFrame:
    """Consecutive quotes of a coin and day on the same side of the threshold, as one row each."""
    side = F.when(F.col("performance") >= threshold, "up").when(F.col("performance") <= -threshold, "down").otherwise("calm")
    order = Window.partitionBy("coin", "day").orderBy("ts", "poll_id")
    sided = changes.withColumn("side", side).withColumn("_before", F.lag("side").over(order))
    turned = F.when(F.col("side") == F.col("_before"), 0).otherwise(1)
    numbered = sided.withColumn("_turn", turned).withColumn("_run", F.sum("_turn").over(order))
    return numbered.groupBy("coin", "day", "_run", "side").agg(
        F.min_by("poll_id", F.struct("ts", "poll_id")).alias("poll_id"),
        F.min("ts").alias("started_at"), F.max("ts").alias("last_at"), F.count("*").alias("n_quotes"),
        F.max("performance").alias("high"), F.min("performance").alias("low"),
    ).drop("_run")


def alerts(runs: DataFrame) -> DataFrame:
    """Join the runs of neighbouring days and keep those off the calm side."""
    keys, order, month = ["coin"], ["started_at", "poll_id"], F.trunc("day", "month")
    linked = previous_value(runs, keys=keys, order=order, bucket=month, value="side", out="_before")
    linked = linked.withColumn("_turn", F.when(F.col("side") == F.col("_before"), 0).otherwise(1))
    linked = running_total(linked, keys=keys, order=order, bucket=month, value="_turn", out="_run")
    whole = linked.groupBy("coin", "_run", "side").agg(
        F.min_by("poll_id", F.struct(*order)).alias("poll_id"),
        F.min("started_at").alias("started_at"), F.max("last_at").alias("last_at"),
        F.sum("n_quotes").alias("n_quotes"), F.max("high").alias("high"), F.min("low").alias("low"),
    )
    following = whole.select("coin", (F.col("_run") - 1).alias("_run"), F.col("started_at").alias("ended_at"))
    return whole.filter("side <> 'calm'").join(following, ["coin", "_run"], "left").select(
        "coin", "poll_id", F.col("side").alias("direction"), "started_at", "last_at", "n_quotes",
        F.when(F.col("side") == "up", F.col("high")).otherwise(F.col("low")).alias("peak"), "ended_at",
    )


def start_move_job(spot: DataFrame, history: DataFrame, folder: str, checkpoint: str, threshold: float = 0.05,
                   trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the day runs under `folder` current with new polls and history responses."""
    both = spot.withColumn("_table", F.lit("spot")).unionByName(history.withColumn("_table", F.lit("history")), allowMissingColumns=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            quotes = P.spot_quotes(batch.filter("_table = 'spot'")).select("poll_id", "coin", "currency", "ts", "price")
            points = P.history_points(batch.filter("_table = 'history'")).select("response_id", "seq", "coin", "currency", "ts", "price")
            new_quotes, new_points = (
                land_by_day(rows.filter("currency = 'usd'"), "ts", f"{folder}/{name}", batch_id) for rows, name in ((quotes, "quotes"), (points, "points"))
            )
        finally:
            batch.unpersist()
        # A point serves quotes from 23 hours after it to a second more than 24, since quote times are floored.
        served = [F.to_date(F.timestamp_seconds(F.unix_seconds("ts") + s)) for s in (DAY_S - HOUR_S, DAY_S + 1)]
        touched = new_quotes.select("day").union(new_points.select(F.explode(F.array(*served)))).distinct()
        days = [r.day for r in touched.collect()]  # calendar days, few however many the rows
        before = {*days, *(d - dt.timedelta(days=1) for d in days)}
        known = spark.read.schema(QUOTES).parquet(f"{folder}/quotes").filter(F.col("day").isin(days))
        past = spark.read.schema(POINTS).parquet(f"{folder}/points").filter(F.col("day").isin(*before))
        changes = change_columns(attach_baseline(known.dropDuplicates(["poll_id", "coin"]), past)).filter("performance is not null")
        # A row without a coin makes sure that a day left without any quote is rewritten too.
        marks = spark.createDataFrame([(d,) for d in days], "day date")
        runs = day_runs(changes, threshold).unionByName(marks, allowMissingColumns=True)
        writer = runs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(f"{folder}/runs")

    return start_batches(both, checkpoint, run, trigger=trigger, state_partitions=state_partitions)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that stand after the batches so far."""
    return alerts(spark.read.schema(RUNS).parquet(f"{folder}/runs").filter("coin is not null"))


def price_move_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None, threshold: float = 0.05,
                      max_files: int | None = None) -> DataFrame:
    """Stretches in which a coin stood at least `threshold` above or below its price a day earlier."""
    root = folder or run_folder(spark, "price_move_alerts")
    start_move_job(
        landed_stream(spark, tables_dir, "spot_responses", max_files),
        landed_stream(spark, tables_dir, "history_responses", max_files),
        root, f"{root}/checkpoint", threshold, state_partitions=replay_partitions(spark),
    ).awaitTermination()
    return read_alerts(spark, root)
