"""The live chain: polls to the price topic, indicators on a second topic, gauges in the metric store.

Three stream jobs hand over through topics, each a broker topic or a folder
(see `sources.topics`), so every job can be restarted on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import indicators as I
from ..plans.metrics import union_metrics, write_metrics
from ..plans.snapshots import poll_indicator_rows, record_place
from ..session import run_folder
from ..sources.topics import RECORD_ID, RECORD_SCHEMA, current_total, decode_snapshots, header, read_topic, write_topic
from .jobs import decode_indicator_messages, dedupe, landed_stream, replay_partitions, start_batches
from .snapshots import start_snapshot_job

GAUGE_SCHEMA = "poll_id bigint, revision bigint, metric string, ts timestamp, value double, job string"


def indicator_records(rows: DataFrame, topic: str = "crypto_indicators") -> DataFrame:
    """Indicator rows as topic records, keyed by poll like the price messages they come from."""
    key, value = F.encode(F.col("poll_id").cast("string"), "UTF-8"), F.encode(I.encode_indicators(), "UTF-8")
    return rows.select(key.alias("key"), value.alias("value"), *record_place(topic))


def start_message_job(records: DataFrame, sink: dict, store: str, checkpoint: str, trigger: dict | None = None,
                      state_partitions: int | None = None) -> StreamingQuery:
    """Price records to indicator messages; the total price of each batch goes to the metric store."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_topic(indicator_records(poll_indicator_rows(batch.withColumn("revision", header("revision")))), sink, batch_id)
            total = decode_snapshots(batch).agg(
                F.lit("total_usd").alias("metric"), F.max("timestamp").alias("ts"), F.sum(current_total()).alias("value")
            )
            write_metrics(union_metrics({"spark_consumer": total.filter("ts is not null")}), store, f"batch-{batch_id}")
        finally:
            batch.unpersist()

    return start_batches(dedupe(records, list(RECORD_ID)), checkpoint, run, trigger=trigger, state_partitions=state_partitions)


def gauges(messages: DataFrame) -> DataFrame:
    """The six gauges that each indicator message sets, a missing field as 0."""
    decoded = I.fill_missing(decode_indicator_messages(messages))
    # Differences are 32-bit numbers; their shortest text reads back exactly only in that type.
    exact = {m: F.col(m).cast("float").cast("double") if m.endswith("_diff") else F.col(m) for m in I.INDICATOR_FIELDS}
    each = F.array(*[F.struct(F.lit(m).alias("metric"), value.alias("value")) for m, value in exact.items()])
    ids = F.col("key").cast("string").cast("long").alias("poll_id"), header("revision").alias("revision")
    return decoded.select(*ids, F.col("timestamp").alias("ts"), F.inline(each))


def start_gauge_store_job(messages: DataFrame, store: str, checkpoint: str, trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Publish the gauges of every indicator message to the metric store."""

    def run(batch: DataFrame, batch_id: int) -> None:
        labelled = gauges(batch).withColumn("job", F.lit("crypto_consumer")).withColumn("instance", F.lit("crypto_consumer"))
        write_metrics(labelled, store, f"batch-{batch_id}")

    return start_batches(dedupe(messages, list(RECORD_ID)), checkpoint, run, trigger=trigger, state_partitions=state_partitions)


def monitor_jobs(spot: DataFrame, history: DataFrame, prices: dict, indicators: dict, store: str, checkpoint: str,
                 trigger: dict | None = None, state_partitions: int | None = None) -> Iterator[StreamingQuery]:
    """Start the three jobs one by one.

    Take them all at once to run them side by side, or wait for each before
    taking the next to work through what has landed.
    """
    spark = spot.sparkSession
    prices, indicators = ({**topic, "headers": True} for topic in (prices, indicators))
    for topic in (prices, indicators):
        if topic.get("format", "parquet") != "kafka":  # a folder can be followed once it exists
            write_topic(spark.createDataFrame([], RECORD_SCHEMA), topic, -1)
    options = {"trigger": trigger, "state_partitions": state_partitions}
    yield start_snapshot_job(spot, history, prices, f"{store}/snapshots", f"{checkpoint}/snapshots", **options)
    yield start_message_job(read_topic(spark, prices, stream=True), indicators, f"{store}/metrics", f"{checkpoint}/messages", **options)
    yield start_gauge_store_job(read_topic(spark, indicators, stream=True), f"{store}/metrics", f"{checkpoint}/gauges", **options)


def live_market_monitor(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the chain over the landed polls; return the gauges that each poll set, as last corrected."""
    root = folder or run_folder(spark, "live_market_monitor")
    for job in monitor_jobs(
        landed_stream(spark, tables_dir, "spot_responses", max_files),
        landed_stream(spark, tables_dir, "history_responses", max_files),
        {"path": f"{root}/prices"}, {"path": f"{root}/indicators"}, root, f"{root}/checkpoint",
        state_partitions=replay_partitions(spark),
    ):
        job.awaitTermination()
    published = spark.read.schema(GAUGE_SCHEMA).parquet(f"{root}/metrics")
    last = F.max_by(F.struct("ts", "value"), "revision").alias("last")
    return published.filter("job = 'crypto_consumer'").groupBy("poll_id", "metric").agg(last).select("poll_id", "metric", "last.ts", "last.value")
