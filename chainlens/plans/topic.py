"""Queries over the landed price topic: indicators, gauges, quality and lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import indicators as I
from ..functions import json as J
from ..functions.timeutil import MICROS, floor_to, latest_step, micros, seconds_between
from ..operators.sequence import prior_running_max
from ..session import load_table, run_folder, table_path, use_utc
from ..sources.topics import RECORD_ID, current_total, decode_snapshots, flatten_long, parse_message, read_topic

RECORD_ORDER = ("timestamp", "partition", "offset")


def distinct_records(records: DataFrame) -> DataFrame:
    """A record landed twice (same topic, partition and offset) counts once."""
    return records.dropDuplicates(list(RECORD_ID))


def indicators_from_records(records: DataFrame, price_type: str = "float") -> DataFrame:
    """Indicator rows of price-topic records: one per record with any non-NULL indicator.

    Diffs keep the price type (32-bit float by default); performance and
    growth are doubles.  Columns: partition, offset, timestamp and the six
    indicators.
    """
    wide = decode_snapshots(records, price_type=price_type)
    ind = wide.select("topic", "partition", "offset", "timestamp", *[v.alias(k) for k, v in I.indicator_columns().items()])
    return I.drop_empty(ind).select("partition", "offset", "timestamp", *I.INDICATOR_FIELDS)


def stream_indicators_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator rows of the whole price topic, computed as one batch."""
    return indicators_from_records(distinct_records(load_table(spark, tables_dir, "price_messages")))


def write_by_day(rows: DataFrame, path: str, day_col: str = "day") -> None:
    """Write rows partitioned by day, replacing only the days being written."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )


def indicator_backfill_rows(records: DataFrame) -> DataFrame:
    ind = indicators_from_records(distinct_records(records))
    return ind.withColumn("day", F.to_date("timestamp")).select(
        "partition", "offset", "timestamp", "day", *I.INDICATOR_FIELDS
    )


def indicator_backfill(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Replay the whole price topic into indicator rows written by day.

    Each written day is overwritten as a whole, so rerunning the backfill
    replaces its rows instead of adding copies.  Returns the written table.
    """
    out = output or run_folder(spark, "indicator_backfill")
    write_by_day(indicator_backfill_rows(load_table(spark, tables_dir, "price_messages")), out)
    return spark.read.parquet(out).select(
        "partition", "offset", "timestamp", "day", *I.INDICATOR_FIELDS
    )


def gauge_values(indicators: DataFrame) -> DataFrame:
    """The six gauges after each indicator message: its own fields, 0 where missing."""
    return I.fill_missing(indicators).select("partition", "offset", "timestamp", *I.INDICATOR_FIELDS)


def gauge_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the six indicator gauges, one row per indicator message."""
    return gauge_values(stream_indicators_batch(spark, tables_dir))


def latest_gauges(indicators: DataFrame) -> DataFrame:
    """Value of each gauge after the last message in (timestamp, partition, offset) order.

    Always six rows; with no messages every gauge is 0.
    """
    g = gauge_values(indicators)
    last = g.agg(F.max_by(F.struct(*I.INDICATOR_FIELDS), F.struct(*RECORD_ORDER)).alias("_g"))
    stack = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.coalesce(F.col("_g").getField(m), F.lit(0.0)).alias("value"))
            for m in I.INDICATOR_FIELDS
        ]
    )
    return last.select(F.inline(stack))


def stream_gauges_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_gauges(stream_indicators_batch(spark, tables_dir))


# Parse outcome classes of a price-topic record, in the order they are tested.
QUALITY_CLASSES = ("malformed", "empty", "missing_coin", "missing_field", "zero_baseline", "complete")


def classify_records(records: DataFrame, coins=("bitcoin", "ethereum"), currency: str = "usd") -> DataFrame:
    """Add `class`: the first matching parse outcome of each record."""
    r = parse_message(records, coins, currency, "double")
    whole = F.col("_json")
    missing_coin = None
    missing_field = None
    zero = None
    for c in coins:
        mc = ~J.is_object(J.field(whole, f"$['{c}']"))
        fields = [F.col("_data").getField(c).getField(f) for f in (currency, f"{currency}_yesterday")]
        mf = fields[0].isNull() | fields[1].isNull()
        zb = fields[1] == 0
        missing_coin = mc if missing_coin is None else missing_coin | mc
        missing_field = mf if missing_field is None else missing_field | mf
        zero = zb if zero is None else zero | zb
    cls = (
        F.when(~J.is_object(whole), "malformed")
        .when(F.size(J.as_map(whole)) == 0, "empty")
        .when(missing_coin, "missing_coin")
        .when(missing_field, "missing_field")
        .when(zero, "zero_baseline")
        .otherwise("complete")
    )
    return r.withColumn("class", cls).drop("_json", "_data")


def price_message_quality(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Daily count of price-topic records per parse outcome.

    Malformed records are written, with their class, to `quarantine`
    (a fresh folder under the shared root by default).
    """
    c = classify_records(distinct_records(load_table(spark, tables_dir, "price_messages")))
    write_quarantine(c, quarantine or run_folder(spark, "price_quarantine"))
    return c.groupBy(F.to_date("timestamp").alias("day"), "class").agg(F.count(F.lit(1)).alias("n"))


def write_quarantine(classified: DataFrame, path: str, classes=("malformed",)) -> None:
    """Append records of the given classes, with their class, to a quarantine folder."""
    classified.filter(F.col("class").isin(*classes)).write.mode("append").parquet(path)


def late_records(records: DataFrame, offsets_per_bucket: int = 1_000_000) -> DataFrame:
    """Records stamped earlier than some record with a lower offset in the same partition."""
    r = distinct_records(records).select("topic", "partition", "offset", "timestamp")
    r = prior_running_max(
        r,
        keys=["topic", "partition"],
        order="offset",
        bucket=F.floor(F.col("offset") / F.lit(offsets_per_bucket)),
        value="timestamp",
        out="prior_max",
    )
    late = r.filter(F.col("timestamp") < F.col("prior_max"))
    return late.select(
        "partition", "offset", "timestamp", "prior_max",
        seconds_between("prior_max", "timestamp").alias("lateness_seconds"),
    )


def late_price_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-topic records that arrived out of timestamp order, and by how much."""
    return late_records(load_table(spark, tables_dir, "price_messages"))


def gauges_on_grid(indicators: DataFrame, end: dt.datetime, span_seconds: int = 1800, step_seconds: int = 60) -> DataFrame:
    """The six gauges at each step end - span, ..., end.

    Messages are first reduced to the last one per step interval (a
    map-side-combined aggregate); each step then takes the latest interval at
    or before it.  Steps before any message read 0.
    """
    n = span_seconds // step_seconds
    e_us = int(end.timestamp() * MICROS)
    s_us = e_us - n * step_seconds * MICROS
    step = step_seconds * MICROS
    g = gauge_values(indicators).filter(micros("timestamp") <= F.lit(e_us))
    k = F.greatest(F.ceil((micros("timestamp") - F.lit(s_us)) / F.lit(step)), F.lit(0)).cast("int")
    per = g.groupBy(k.alias("_k")).agg(
        F.max_by(F.struct(*I.INDICATOR_FIELDS), F.struct(*RECORD_ORDER)).alias("_g"),
        F.max(F.struct(*RECORD_ORDER)).alias("_o"),
    )
    # Each interval's last message serves its own step and every later one.
    spread = per.select(F.explode(F.sequence("_k", F.lit(n))).alias("_s"), "_g", "_o")
    at = spread.groupBy("_s").agg(F.max_by("_g", "_o").alias("_g"))
    grid = indicators.sparkSession.range(0, n + 1).select(F.col("id").cast("int").alias("_s"))
    out = grid.join(at, on="_s", how="left")
    return out.select(
        F.timestamp_micros(F.lit(s_us) + F.col("_s").cast("long") * F.lit(step)).alias("ts"),
        *[F.coalesce(F.col("_g").getField(m), F.lit(0.0)).alias(m) for m in I.INDICATOR_FIELDS],
    )


def market_report(
    spark: SparkSession, tables_dir: str, end: dt.datetime | None = None, span_seconds: int = 1800, step_seconds: int = 60
) -> DataFrame:
    """Market dashboard: the six gauges each minute over the 30 minutes up to `end`.

    `end` defaults to the latest record timestamp floored to the minute.
    """
    records = distinct_records(load_table(spark, tables_dir, "price_messages"))
    if end is None:
        end = latest_step(records, "timestamp", step_seconds)
    return gauges_on_grid(indicators_from_records(records), end, span_seconds, step_seconds)


def batch_totals(records: DataFrame, trigger_seconds: int = 60, price_type: str = "float") -> DataFrame:
    """Replay of the per-batch `total_usd` metric with a fixed trigger interval.

    Records are assigned to the micro-batch of the interval their timestamp
    falls in; the gauge is set when the batch ends.  Columns: ts (batch end),
    total_usd.
    """
    wide = decode_snapshots(distinct_records(records), price_type=price_type)
    start = floor_to("timestamp", trigger_seconds)
    per = wide.groupBy(start.alias("_b")).agg(F.sum(current_total(price_type=price_type)).alias("total_usd"))
    return per.select(
        (F.col("_b") + F.make_dt_interval(secs=F.lit(trigger_seconds))).alias("ts"),
        F.coalesce(F.col("total_usd").cast("double"), F.lit(0.0)).alias("total_usd"),
    )


def total_report(
    spark: SparkSession, tables_dir: str, end: dt.datetime | None = None, span_seconds: int = 300, step_seconds: int = 60
) -> DataFrame:
    """Total dashboard: the total_usd gauge (latest micro-batch's summed prices) each minute
    over the 5 minutes up to `end`.  The gauge holds its last value between batches.
    """
    records = load_table(spark, tables_dir, "price_messages")
    totals = batch_totals(records, trigger_seconds=step_seconds)
    if end is None:
        end = latest_step(totals, "ts", step_seconds)
    n = span_seconds // step_seconds
    e_us = int(end.timestamp() * MICROS)
    s_us = e_us - n * step_seconds * MICROS
    step = step_seconds * MICROS
    t = totals.filter(micros("ts") <= F.lit(e_us))
    k = F.greatest(F.ceil((micros("ts") - F.lit(s_us)) / F.lit(step)), F.lit(0)).cast("int")
    per = t.groupBy(k.alias("_k")).agg(F.max_by("total_usd", "ts").alias("v"), F.max("ts").alias("o"))
    spread = per.select(F.explode(F.sequence("_k", F.lit(n))).alias("_s"), "v", "o")
    at = spread.groupBy("_s").agg(F.max_by("v", "o").alias("total_usd"))
    return at.select(
        F.timestamp_micros(F.lit(s_us) + F.col("_s").cast("long") * F.lit(step)).alias("ts"),
        F.lit("total_usd").alias("metric"),
        "total_usd",
    )


def price_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the landed price topic with Kafka's columns (payload and record time)."""
    use_utc(spark)
    return read_topic(spark, {"format": "parquet", "path": table_path(tables_dir, "price_messages")})


def decode_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-topic records decoded to 32-bit float snapshot columns; malformed ones as NULLs."""
    return decode_snapshots(distinct_records(price_topic_scan(spark, tables_dir)))


def flatten_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded snapshots in the long layout: one row per record and coin."""
    return flatten_long(decode_prices(spark, tables_dir))


def batch_total_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The total_usd metric of each one-minute micro-batch of a replay of the topic."""
    return batch_totals(load_table(spark, tables_dir, "price_messages"))


def latest_gauges_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six gauges after the last indicator message of the whole topic."""
    return stream_gauges_batch(spark, tables_dir)
