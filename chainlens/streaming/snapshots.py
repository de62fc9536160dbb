"""Price snapshots as a stream that corrects itself when price history lands late.

Polls and history points land per batch and day.  A point can only be the day-earlier
price of polls one day after it, so a batch works out again the days that its polls
and points belong to, and no others.  What then differs from what was published
before goes to the price topic; consumers keep the highest revision of a poll.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.prices import DAY_S, HOUR_S
from ..plans.snapshots import SNAPSHOT_COINS, VERSIONS, poll_prices, snapshot_records, snapshot_versions
from ..session import run_folder
from ..sources import prices as P
from ..sources.topics import write_topic
from .jobs import land_by_day, landed_stream, replay_partitions, start_batches

PRICES = ("bitcoin_usd", "bitcoin_usd_yesterday", "ethereum_usd", "ethereum_usd_yesterday")
POLLS = "poll_id bigint, fetched_at timestamp, bitcoin_usd double, ethereum_usd double, day date"
POINTS = "response_id bigint, seq int, coin string, currency string, ts timestamp, price double, fetched_at timestamp, day date"
REVISIONS = (
    "poll_id bigint, fetched_at timestamp, version int, valid_from timestamp, valid_to timestamp, "
    + ", ".join(f"{p} double" for p in PRICES)
    + ", day date, batch bigint"
)


def published(spark: SparkSession, folder: str, days: list[dt.date] | None = None, before: int | None = None) -> DataFrame:
    """All versions as last written, of chosen days and by batches `before` one if given.

    Each batch writes whole days anew beside the older ones, so readers always find
    a complete table, and the last batch of a day holds.
    """
    rows = spark.read.schema(REVISIONS).parquet(f"{folder}/revisions")
    if days is not None:
        rows = rows.filter(F.col("day").isin(days))
    if before is not None:
        rows = rows.filter(F.col("batch") < before)
    return rows.join(rows.groupBy("day").agg(F.max("batch").alias("batch")), ["day", "batch"])


def news(now: DataFrame, before: DataFrame, every_version: bool) -> DataFrame:
    """Rows of `now` that `before` lacks: current snapshots, or all versions.

    Where only a past version is new, the current one follows again, so that the last
    record of a poll is always the one that holds.
    """
    keys = ["valid_from", *PRICES] if every_version else list(PRICES)
    if not every_version:
        now, before = now.filter("valid_to is null"), before.filter("valid_to is null")
    sent = before.select(F.col("poll_id").alias("_poll"), *[F.col(k).alias(f"_{k}") for k in keys])
    equal = reduce(lambda a, k: a & F.col(k).eqNullSafe(F.col(f"_{k}")), keys, F.col("poll_id") == F.col("_poll"))
    marked = now.join(sent, equal, "left").withColumn("_new", F.col("_poll").isNull())
    changed = F.max("_new").over(Window.partitionBy("poll_id"))
    return marked.withColumn("_changed", changed).filter("_new or (_changed and valid_to is null)").select(*now.columns)


def start_snapshot_job(spot: DataFrame, history: DataFrame, sink: dict, folder: str, checkpoint: str, every_version: bool = False,
                       trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Send each poll's snapshot to the price topic, and again whenever history that lands later changes it.

    `folder` keeps the landed days and all versions (see `published`).  With
    `every_version`, versions that were never the last ones are sent too.
    """
    spark = spot.sparkSession
    spark.createDataFrame([], REVISIONS).drop("batch").write.mode("overwrite").partitionBy("day").parquet(f"{folder}/revisions/batch=-1")  # a folder to read from
    both = spot.withColumn("_table", F.lit("spot")).unionByName(history.withColumn("_table", F.lit("history")), allowMissingColumns=True)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            new_polls = land_by_day(poll_prices(batch.filter("_table = 'spot'")), "fetched_at", f"{folder}/polls", batch_id)
            wanted = batch.filter(F.col("coin").isin(*SNAPSHOT_COINS) & (F.col("currency") == "usd") & (F.col("_table") == "history"))
            new_points = land_by_day(P.history_points(wanted, keep=["fetched_at"]), "ts", f"{folder}/points", batch_id)
        finally:
            batch.unpersist()
        # A point serves polls from 23 hours after it to a second more than 24, since poll times are floored.
        served = [F.to_date(F.timestamp_seconds(F.unix_seconds("ts") + s)) for s in (DAY_S - HOUR_S, DAY_S + 1)]
        touched = new_polls.select("day").union(new_points.select(F.explode(F.array(*served)))).distinct()
        days = [r.day for r in touched.collect()]  # calendar days, few however many the rows
        if not days:
            return
        earlier = {*days, *(d - dt.timedelta(days=1) for d in days)}
        polls = spark.read.schema(POLLS).parquet(f"{folder}/polls").filter(F.col("day").isin(days)).drop("day").dropDuplicates(["poll_id"])
        points = spark.read.schema(POINTS).parquet(f"{folder}/points").filter(F.col("day").isin(*earlier))
        now = land_by_day(snapshot_versions(polls, points), "fetched_at", f"{folder}/revisions", batch_id)
        changes = news(now, published(spark, folder, days, before=batch_id), every_version)
        revision = F.lit(batch_id).cast("long") * VERSIONS + F.col("version")
        write_topic(snapshot_records(changes.withColumn("revision", revision)), sink, batch_id)

    return start_batches(both, checkpoint, run, trigger=trigger, state_partitions=state_partitions)


def _replay(spark: SparkSession, tables_dir: str, root: str, max_files: int | None, every_version: bool) -> DataFrame:
    start_snapshot_job(
        landed_stream(spark, tables_dir, "spot_responses", max_files), landed_stream(spark, tables_dir, "history_responses", max_files),
        {"path": f"{root}/messages"}, root, f"{root}/checkpoint", every_version, state_partitions=replay_partitions(spark),
    ).awaitTermination()
    return published(spark, root)


def stream_snapshots(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the snapshot job over the landed responses; return the snapshots that hold after all of them."""
    root = folder or run_folder(spark, "stream_snapshots")
    return _replay(spark, tables_dir, root, max_files, False).filter("valid_to is null").select("poll_id", "fetched_at", *PRICES)


def snapshot_revisions(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the snapshot job, sending every version; return all versions of every poll's snapshot."""
    root = folder or run_folder(spark, "snapshot_revisions")
    return _replay(spark, tables_dir, root, max_files, True).select("poll_id", "version", "valid_from", "valid_to", *PRICES)
