"""The metric store: every job's metrics as one long table for range queries.

Rows are (job, instance, metric, ts, value), written partitioned by UTC day,
job and load, so a range query reads only the days it covers and jobs write side by side.  Sources:

* scraper samples (`up`, scrape durations, samples scraped), as landed;
* the producer's counters (`messages_sent_total`, `errors_sending_total`)
  after every send, and its summaries (`<name>_count`, `<name>_sum`) after
  every observation, each counting from 0 in every run;
* the consumer's six indicator gauges after every indicator message;
* the indicator job's `total_usd` gauge after every micro-batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import indicators as I
from ..functions.timeutil import time_range
from ..operators.sequence import running_total
from ..session import load_table, run_folder
from . import topic

METRIC_COLUMNS = ("job", "instance", "metric", "ts", "value")


def producer_counters(sends: DataFrame) -> DataFrame:
    """Sent and failed counters of each run after every send (instance, metric, ts, value)."""
    s = sends.dropDuplicates(["run_id", "seq"]).select(
        "instance", "run_id", "ts", "seq",
        (F.col("outcome") == "ok").cast("long").alias("ok"),
        (F.col("outcome") == "async_error").cast("long").alias("err"),
    )
    keys = ["instance", "run_id"]
    day = F.to_date("ts")
    s = running_total(s, keys=keys, order=["ts", "seq"], bucket=day, value="ok", out="sent")
    s = running_total(s, keys=keys, order=["ts", "seq"], bucket=day, value="err", out="failed")
    return s.select(
        "instance", "ts",
        F.inline(
            F.array(
                F.struct(F.lit("messages_sent_total").alias("metric"), F.col("sent").cast("double").alias("value")),
                F.struct(F.lit("errors_sending_total").alias("metric"), F.col("failed").cast("double").alias("value")),
            )
        ),
    )


def producer_summaries(timings: DataFrame) -> DataFrame:
    """Count and sum of each elapsed-time summary of a run after every observation."""
    t = timings.dropDuplicates().withColumn("one", F.lit(1.0))
    keys = ["instance", "run_id", "metric"]
    day = F.to_date("ts")
    t = running_total(t, keys=keys, order=["ts", "seconds"], bucket=day, value="one", out="n")
    t = running_total(t, keys=keys, order=["ts", "seconds"], bucket=day, value="seconds", out="total")
    return t.select(
        "instance", "ts",
        F.inline(
            F.array(
                F.struct(F.concat("metric", F.lit("_count")).alias("metric"), F.col("n").alias("value")),
                F.struct(F.concat("metric", F.lit("_sum")).alias("metric"), F.col("total").alias("value")),
            )
        ),
    )


def consumer_gauges(records: DataFrame) -> DataFrame:
    """The six indicator gauges after every indicator message."""
    g = topic.gauge_values(topic.indicators_from_records(topic.distinct_records(records)))
    return g.select(
        F.col("timestamp").alias("ts"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in I.INDICATOR_FIELDS])),
    )


def union_metrics(parts: Mapping[str, DataFrame], instances: Mapping[str, str] | None = None) -> DataFrame:
    """Label each job's (instance?, metric, ts, value) rows with the job and merge them."""
    out = None
    for job, df in parts.items():
        if "instance" not in df.columns:
            df = df.withColumn("instance", F.lit((instances or {}).get(job, job)))
        df = df.select(F.lit(job).alias("job"), "instance", "metric", "ts", F.col("value").cast("double"))
        out = df if out is None else out.unionByName(df)
    return out


def write_metrics(long: DataFrame, path: str, load: str = "all") -> None:
    """Write metric rows partitioned by day, job and load.

    Only what the same job and `load` wrote of a day is replaced, so streams
    give each batch its own load and a repeated batch leaves no copies.
    """
    (
        long.withColumn("day", F.to_date("ts"))
        .withColumn("load", F.lit(load))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "job", "load")
        .parquet(path)
    )


def select_series(samples: DataFrame, names: Sequence[str], end: dt.datetime, span_seconds: int, **labels) -> DataFrame:
    """Series by metric name and label equality over (end - span, end].

    On a day-partitioned store the day bounds prune partitions before the scan.
    """
    start = end - dt.timedelta(seconds=span_seconds)
    cond = F.col("metric").isin(*names) & (F.col("ts") > F.lit(start)) & (F.col("ts") <= F.lit(end))
    if "day" in samples.columns:
        cond = cond & F.col("day").between(F.lit(start.date()), F.lit(end.date()))
    for k, v in labels.items():
        cond = cond & (F.col(k) == v)
    return samples.filter(cond)


def all_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = load_table(spark, tables_dir, "price_messages")
    totals = topic.batch_totals(records).select("ts", F.lit("total_usd").alias("metric"), F.col("total_usd").alias("value"))
    scraped = load_table(spark, tables_dir, "scrape_samples").dropDuplicates()
    parts = {
        "crypto_producer": producer_counters(load_table(spark, tables_dir, "send_log")).unionByName(
            producer_summaries(load_table(spark, tables_dir, "op_timings"))
        ),
        "crypto_consumer": consumer_gauges(records),
        "spark_consumer": totals,
    }
    produced = union_metrics(parts, {"crypto_consumer": "crypto-consumer:8002", "spark_consumer": "spark-consumer:8001"})
    return scraped.select(*METRIC_COLUMNS).unionByName(produced)


def metric_store(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Load every job's metrics into the long day-partitioned store and return it."""
    out = path or run_folder(spark, "metric_store")
    write_metrics(all_metrics(spark, tables_dir), out)
    return spark.read.parquet(out).select(*METRIC_COLUMNS, "day")


def metric_select(spark: SparkSession, tables_dir: str, names: Sequence[str] = ("total_usd", "btc_performance"),
                  span_seconds: int = 1800, end: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """Range selection on the metric store: chosen series over the span up to `end`
    (default: the latest sample of those series).

    `path` names an existing store; without it the landed tables are loaded into a new one.
    """
    store = spark.read.parquet(path) if path else metric_store(spark, tables_dir)
    if end is None:
        end = time_range(store.filter(F.col("metric").isin(*names)), "ts")[1]
    return select_series(store, names, end, span_seconds).select(*METRIC_COLUMNS)
