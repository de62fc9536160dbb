"""Streaming jobs and the helpers that run them over landed tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import indicators as I
from ..plans import health as H
from ..plans import mempool as MP
from ..plans.collectors import JSON_SOURCES, REJECT_SCHEMA, quarantine, rejected
from ..plans.metrics import write_metrics
from ..plans.topic import RECORD_ORDER, indicators_from_records
from ..session import load_table, run_folder, shared_root, table_path, use_utc
from ..sources import mempool as M
from ..sources import prices as P
from ..sources.topics import RECORD_ID, current_total, decode_snapshots

INDICATOR_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, btc_diff float, btc_performance double, "
    "btc_growth double, eth_diff float, eth_performance double, eth_growth double, value string"
)


def landed_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a landed table as a file stream (new files under `<name>.parquet` are picked up)."""
    use_utc(spark)
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return r.parquet(path)
    # A single landed file: watch its folder for files of that name.
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def folder_stream(spark: SparkSession, folder: str, schema, max_files: int | None = None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def start_batches(df: DataFrame, checkpoint: str, fn: Callable, mode: str = "append", trigger: dict | None = None,
           name: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Start a foreachBatch query.

    `state_partitions` sets the number of state-store partitions of a new
    query (Spark fixes it when a checkpoint is first created); the session's
    own shuffle setting is restored right after the start.
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if state_partitions is None:
        return w.start()
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return w.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def replay_partitions(spark: SparkSession) -> int:
    """State partitions for replaying landed tables: one per core of the cluster."""
    try:
        return max(1, spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def dedupe(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Drop repeated records of a stream, however late a copy arrives.

    The state store remembers every key seen, so a new record is never taken
    for an old one by its age.  Its size follows the distinct keys; RocksDB
    keeps it on disk.
    """
    return stream.dropDuplicates(keys)


def _overwrite(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def land_by_day(rows: DataFrame, time: str, folder: str, batch_id: int) -> DataFrame:
    """Write a batch's rows by the day of `time` and read them back; a repeated batch replaces its own."""
    dated = rows.withColumn("day", F.to_date(time)).filter("day is not null")
    path = f"{folder}/batch={batch_id}"
    dated.write.mode("overwrite").partitionBy("day").parquet(path)
    return rows.sparkSession.read.schema(dated.schema).parquet(path)


# Price topic to indicator messages and the per-batch total.
def start_indicator_job(records: DataFrame, indicators_path: str, metrics_path: str, checkpoint: str,
                        trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Price-topic records to indicator messages, plus `total_usd` per micro-batch.

    A record (topic, partition, offset) counts once across batches.  Each
    batch writes its indicator rows (typed columns and the JSON message
    `value`, NULL fields left out) and one `total_usd` row: the sum of the
    two current prices of all its records, NULL as 0, 0 for an empty batch.
    """
    deduped = dedupe(records, list(RECORD_ID))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ind = indicators_from_records(batch)
            _overwrite(ind.withColumn("value", I.encode_indicators()), _batch_path(indicators_path, batch_id))
            total = decode_snapshots(batch).agg(
                F.coalesce(F.sum(current_total()), F.lit(0).cast("float")).alias("total_usd"),
                F.max("timestamp").alias("last_record"),
                F.count(F.lit(1)).alias("records"),
            ).select(F.lit(batch_id).cast("long").alias("batch"), "total_usd", "last_record", "records")
            _overwrite(total, _batch_path(metrics_path, batch_id))
        finally:
            batch.unpersist()

    return start_batches(deduped, checkpoint, run, trigger=trigger, name=None, state_partitions=state_partitions)


def stream_indicators(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    """Run the indicator job over the landed price topic and return the written indicator rows."""
    root = folder or run_folder(spark, "stream_indicators")
    q = start_indicator_job(
        landed_stream(spark, tables_dir, "price_messages", max_files),
        f"{root}/indicators", f"{root}/metrics", f"{root}/checkpoint",
        state_partitions=replay_partitions(spark),
    )
    q.awaitTermination()
    return read_indicators(spark, f"{root}/indicators")


def read_indicators(spark: SparkSession, path: str) -> DataFrame:
    cols = ["partition", "offset", "timestamp", *I.INDICATOR_FIELDS]
    try:
        return spark.read.parquet(path).select(*cols)
    except Exception as e:  # no batch has produced output yet
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], INDICATOR_SCHEMA).select(*cols)
        raise


# Current values in the metric store.
PUBLISHED = "instance string, run_id bigint, metric string, ts timestamp, value double, day date, job string, load string"


def start_publishing(changed: DataFrame, job: str, store: str, checkpoint: str, trigger: dict | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Publish what each batch changes of a job's current values to the metric store, as a load of its own."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_metrics(batch.withColumn("job", F.lit(job)), store, f"batch-{batch_id}")

    return start_batches(changed, checkpoint, run, mode="update", trigger=trigger, state_partitions=state_partitions)


def current_values(spark: SparkSession, store: str, job: str, keys: list[str]) -> DataFrame:
    """The value that a job published last for each of `keys`; none before its first batch."""
    if not is_directory(spark, store):
        return spark.createDataFrame([], PUBLISHED).select(*keys, "value")
    batch = F.substring_index("load", "-", -1).cast("long")
    return spark.read.schema(PUBLISHED).parquet(store).filter(F.col("job") == job).groupBy(*keys).agg(F.max_by("value", batch).alias("value"))


# Indicator messages to the six gauges.
def gauge_stream(indicators: DataFrame) -> DataFrame:
    """Streaming aggregate: per gauge, its field of the last message (missing = 0) and that message's time."""
    g = I.fill_missing(indicators)
    long = g.select(
        F.struct(*RECORD_ORDER).alias("_o"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in I.INDICATOR_FIELDS])),
    )
    return long.groupBy("metric").agg(F.max_by("value", "_o").alias("value"), F.max("_o.timestamp").alias("ts"))


def start_gauge_job(indicators: DataFrame, store: str, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep the six gauges current in the metric store."""
    labelled = gauge_stream(indicators).withColumn("instance", F.lit("crypto-consumer:8002"))
    return start_publishing(labelled, "crypto_consumer", store, checkpoint, trigger, state_partitions)


def read_gauges(spark: SparkSession, store: str) -> DataFrame:
    """The six gauges as last published, 0 before any message."""
    names = spark.createDataFrame([(m,) for m in I.INDICATOR_FIELDS], "metric string")
    published = current_values(spark, store, "crypto_consumer", ["metric"])
    return names.join(published, "metric", "left").select("metric", F.coalesce("value", F.lit(0.0)).alias("value"))


def stream_gauges(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run the indicator job, then the gauge job over its indicator messages; return the gauges."""
    root = folder or run_folder(spark, "stream_gauges")
    stream_indicators(spark, tables_dir, folder=f"{root}/indicator_job")
    ind = folder_stream(spark, f"{root}/indicator_job/indicators", INDICATOR_SCHEMA)
    q = start_gauge_job(ind, f"{root}/metrics", f"{root}/checkpoint", state_partitions=replay_partitions(spark))
    q.awaitTermination()
    return read_gauges(spark, f"{root}/metrics")


# Producer health counters.
def health_stream(sends: DataFrame, timings: DataFrame) -> DataFrame:
    """Long streaming aggregate (instance, run_id, metric, value) of counters and summaries, with the time of their last event."""
    s = dedupe(sends, ["run_id", "seq"]).select(
        "instance",
        "run_id",
        "ts",
        F.inline(
            F.array(
                F.struct(F.lit("messages_sent_total").alias("metric"), (F.col("outcome") == "ok").cast("double").alias("v")),
                F.struct(F.lit("errors_sending_total").alias("metric"), (F.col("outcome") == "async_error").cast("double").alias("v")),
            )
        ),
    )
    t = dedupe(timings, timings.columns).select(
        "instance",
        "run_id",
        "ts",
        F.inline(
            F.array(
                F.struct(F.concat("metric", F.lit("_count")).alias("metric"), F.lit(1.0).alias("v")),
                F.struct(F.concat("metric", F.lit("_sum")).alias("metric"), F.col("seconds").alias("v")),
            )
        ),
    )
    return s.unionByName(t).groupBy("instance", "run_id", "metric").agg(F.sum("v").alias("value"), F.max("ts").alias("ts"))


def start_health_job(sends: DataFrame, timings: DataFrame, store: str, checkpoint: str,
                     trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep every run's counters and summaries current in the metric store."""
    return start_publishing(health_stream(sends, timings), "crypto_producer", store, checkpoint, trigger, state_partitions)


def stream_delivery_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run the health job over landed send logs and timings; return the published metrics."""
    root = folder or run_folder(spark, "stream_delivery_counts")
    q = start_health_job(
        landed_stream(spark, tables_dir, "send_log"), landed_stream(spark, tables_dir, "op_timings"),
        f"{root}/metrics", f"{root}/checkpoint", state_partitions=replay_partitions(spark),
    )
    q.awaitTermination()
    return current_values(spark, f"{root}/metrics", "crypto_producer", ["instance", "run_id", "metric"])


# Latest quote per coin and currency.
def latest_quote_stream(spot: DataFrame) -> DataFrame:
    q = P.spot_quotes(spot, dedupe=False)
    return q.groupBy("coin", "currency").agg(
        F.max_by(F.struct("ts", "price", "poll_id"), F.struct("ts", "poll_id")).alias("q")
    ).select("coin", "currency", "q.ts", "q.price", "q.poll_id")


def start_latest_quotes_job(spot: DataFrame, table_path_: str, checkpoint: str, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, table_path_)

    return start_batches(latest_quote_stream(spot), checkpoint, run, mode="complete", trigger=trigger, state_partitions=state_partitions)


def stream_latest_quotes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_folder(spark, "stream_latest_quotes")
    q = start_latest_quotes_job(
        landed_stream(spark, tables_dir, "spot_responses"), f"{root}/latest", f"{root}/checkpoint",
        state_partitions=replay_partitions(spark),
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/latest")


# Mempool feed.
def _frames(frames: DataFrame) -> DataFrame:
    """Parsed frames of a stream, each frame_id once."""
    return M.parse_frames(dedupe(frames, ["frame_id"]), dedupe=False)


def start_channel_count_job(frames: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    counts = MP.channel_counts(_frames(frames))

    def run(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, table)

    return start_batches(counts, checkpoint, run, mode="complete", trigger=trigger, state_partitions=state_partitions)


def mempool_channel_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_folder(spark, "mempool_channel_counts")
    q = start_channel_count_job(
        landed_stream(spark, tables_dir, "mempool_frames"), f"{root}/counts", f"{root}/checkpoint",
        state_partitions=replay_partitions(spark),
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/counts")


def start_fee_window_job(frames: DataFrame, table: str, checkpoint: str, minutes: int = 10,
                         trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Fee statistics per tumbling window; no watermark on the windows, so late frames still count."""
    stats = MP.fee_window_stats(MP.fee_frames(_frames(frames)), minutes)

    def run(batch: DataFrame, batch_id: int) -> None:
        _overwrite(batch, table)

    return start_batches(stats, checkpoint, run, mode="complete", trigger=trigger, state_partitions=state_partitions)


def mempool_fee_windows(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    root = folder or run_folder(spark, "mempool_fee_windows")
    q = start_fee_window_job(
        landed_stream(spark, tables_dir, "mempool_frames"), f"{root}/windows", f"{root}/checkpoint",
        state_partitions=replay_partitions(spark),
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/windows")


def start_frame_job(frames: DataFrame, table: str, checkpoint: str, keys=None, trigger: dict | None = None,
                    state_partitions: int | None = None) -> StreamingQuery:
    """Append one row per top-level key of each new object frame to a day-partitioned table.

    The file sink's commit log makes the append exactly-once across restarts.
    """
    rows = M.frame_keys(_frames(frames), keys).withColumn("day", F.to_date("received_at"))
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy("day")
    w = w.trigger(**(trigger or {"availableNow": True}))
    if state_partitions is None:
        return w.start(table)
    before = frames.sparkSession.conf.get("spark.sql.shuffle.partitions")
    frames.sparkSession.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return w.start(table)
    finally:
        frames.sparkSession.conf.set("spark.sql.shuffle.partitions", before)


def start_reject_job(frames: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Put feed frames that can't be used into the quarantine table as they arrive."""

    def run(batch: DataFrame, batch_id: int) -> None:
        quarantine(batch, path, f"batch-{batch_id}")

    return start_batches(rejected(frames, "mempool_frames"), checkpoint, run, trigger=trigger, state_partitions=state_partitions)


def collector_rejects(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Quarantine of all landed responses and feed frames whose body can't be used."""
    root = folder or run_folder(spark, "collector_rejects")
    responses = [name for name in JSON_SOURCES if name != "mempool_frames"]
    for name in responses:
        quarantine(rejected(load_table(spark, tables_dir, name), name), f"{root}/rejects", "responses")
    frames = landed_stream(spark, tables_dir, "mempool_frames")
    start_reject_job(frames, f"{root}/rejects", f"{root}/checkpoint", state_partitions=replay_partitions(spark)).awaitTermination()
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{root}/rejects").select("source", "id", "ts", "reason", "body")


# Scrape targets going down.
ALERT_SCHEMA = (
    "down_from timestamp, down_to timestamp, n_samples bigint, recovered_at timestamp, job string, instance string"
)


def start_down_alert_job(samples: DataFrame, samples_path: str, alerts_path: str, checkpoint: str,
                         min_samples: int = 2, trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Alert on stretches of >= `min_samples` consecutive down scrapes, updated on recovery.

    Each batch lands its 'up' samples.  New samples of a target can only
    change the stretches between the last up scrape before them and the first
    up scrape after them, so only that window of the target's landed samples
    is rescanned; the target's alerts outside it are kept.  The target's alert
    partition is then rewritten, so out-of-order samples are handled exactly.
    """
    ups = samples.filter(F.col("metric") == "up").select("job", "instance", "ts", "value")
    target = ["job", "instance"]

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(samples_path, batch_id))
        spark = batch.sparkSession
        shared_root(spark)
        span = batch.groupBy(*target).agg(F.min("ts").alias("_nmin"), F.max("ts").alias("_nmax"))
        landed = spark.read.parquet(samples_path).select("job", "instance", "ts", "value").join(span, on=target)
        up = F.col("value") == 1
        bounds = landed.groupBy(*target).agg(
            F.max(F.when(up & (F.col("ts") < F.col("_nmin")), F.col("ts"))).alias("_lo"),
            F.min(F.when(up & (F.col("ts") > F.col("_nmax")), F.col("ts"))).alias("_hi"),
        )
        inside = (F.col("_lo").isNull() | (F.col("ts") >= F.col("_lo"))) & (F.col("_hi").isNull() | (F.col("ts") <= F.col("_hi")))
        window = landed.join(bounds, on=target).filter(inside).select("job", "instance", "ts", "value")
        fresh = H.target_down_runs(window, min_samples)
        keep = None
        if is_directory(spark, alerts_path):
            old = spark.read.schema(ALERT_SCHEMA).parquet(alerts_path).join(bounds, on=target)
            outside = (F.col("_lo").isNotNull() & (F.col("down_to") < F.col("_lo"))) | (
                F.col("_hi").isNotNull() & (F.col("down_from") > F.col("_hi"))
            )
            keep = old.filter(outside).select(*fresh.columns)
        merged = fresh if keep is None else fresh.unionByName(keep)
        # An empty row per touched target makes sure that its partition is rewritten,
        # also when late samples leave it without any alert.
        merged = merged.unionByName(span.select(*target), allowMissingColumns=True)
        # Cut the lineage to the alert table before its partitions are rewritten.
        merged = merged.checkpoint()
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*target)
            .parquet(alerts_path)
        )

    return start_batches(ups, checkpoint, run, trigger=trigger, state_partitions=state_partitions)


def target_down_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None, max_files: int | None = None) -> DataFrame:
    root = folder or run_folder(spark, "target_down_alerts")
    q = start_down_alert_job(
        landed_stream(spark, tables_dir, "scrape_samples", max_files),
        f"{root}/samples", f"{root}/alerts", f"{root}/checkpoint",
        state_partitions=replay_partitions(spark),
    )
    q.awaitTermination()
    cols = ["job", "instance", "down_from", "down_to", "n_samples", "recovered_at"]
    return read_alerts(spark, f"{root}/alerts").select(*cols)


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand, without the empty rows that mark targets as up to date."""
    if not is_directory(spark, path):
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(path).filter("down_from is not null")


def decode_indicator_messages(messages: DataFrame) -> DataFrame:
    """Indicator messages (JSON `value`) back to the six indicators as doubles."""
    schema = "struct<" + ", ".join(f"{m}: double" for m in I.INDICATOR_FIELDS) + ">"
    keep = [c for c in messages.columns if c not in I.INDICATOR_FIELDS and c != "value"]
    v = messages.select(*keep, F.from_json(F.col("value").cast("string"), schema).alias("_m"))
    return v.select(*keep, *[F.col("_m").getField(m).alias(m) for m in I.INDICATOR_FIELDS])


def indicator_topic_scan(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Run the indicator job and read its messages back as the consumer decodes them."""
    root = folder or run_folder(spark, "indicator_topic_scan")
    stream_indicators(spark, tables_dir, folder=root)
    msgs = spark.read.parquet(f"{root}/indicators").select("partition", "offset", "timestamp", "value")
    return decode_indicator_messages(msgs)


# Explorer pages to typed transactions.
def start_page_job(pages: DataFrame, valid_path: str, quarantine_path: str, checkpoint: str,
                   trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Parse newly landed explorer pages; valid rows and error rows go to separate tables.

    Each micro-batch overwrites its own partition in both tables, so a
    replayed batch replaces its rows.
    """
    from ..sources.ethereum import eth_transactions

    rows = eth_transactions(pages)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _overwrite(batch.filter(F.col("error").isNull()), _batch_path(valid_path, batch_id))
            _overwrite(batch.filter(F.col("error").isNotNull()), _batch_path(quarantine_path, batch_id))
        finally:
            batch.unpersist()

    return start_batches(rows, checkpoint, run, trigger=trigger, state_partitions=state_partitions)
