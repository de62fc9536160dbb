"""Queries over the mempool feed: frames, blocks, size series, fees and rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.timeutil import floor_to
from ..operators.asof import KEYLESS_BUCKET_SECONDS, asof_backward
from ..session import load_table
from ..sources import mempool as M
from .bitcoin import spot_bitcoin_usd


def frames_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.parse_frames(load_table(spark, tables_dir, "mempool_frames"))


def mempool_feed_frames(spark: SparkSession, tables_dir: str, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per top-level key of each object frame, optionally only for chosen keys."""
    return M.frame_keys(frames_table(spark, tables_dir), keys)


def write_frames(rows: DataFrame, path: str) -> None:
    """Append frame rows to a frames table partitioned by day of receipt."""
    rows.withColumn("day", F.to_date("received_at")).write.mode("append").partitionBy("day").parquet(path)


def mempool_block_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per block height announced on the feed, from its first announcing frame."""
    b = M.channel(frames_table(spark, tables_dir), "block")
    o = F.col("obj")
    b = b.select(
        "frame_id",
        "received_at",
        J.integer(J.field(o, "$.height")).alias("height"),
        J.string(J.field(o, "$.id")).alias("block_id"),
        F.timestamp_seconds(J.number(J.field(o, "$.timestamp"))).alias("block_time"),
        J.integer(J.field(o, "$.tx_count")).alias("tx_count"),
        J.integer(J.field(o, "$.size")).alias("size"),
        J.number(J.field(o, "$.extras.medianFee")).alias("median_fee"),
    ).filter(F.col("height").isNotNull())
    first = b.groupBy("height").agg(
        F.min_by(
            F.struct("block_id", "block_time", "tx_count", "size", "median_fee", "received_at"),
            F.struct("received_at", "frame_id"),
        ).alias("f"),
        F.count(F.lit(1)).alias("n_frames"),
    )
    return first.select(
        "height", "f.block_id", "f.block_time", "f.tx_count", "f.size", "f.median_fee",
        F.col("f.received_at").alias("first_received"), "n_frames",
    )


def mempool_size_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, the last reported mempool transaction count, bytes and inflow rate."""
    m = M.channel(frames_table(spark, tables_dir), "mempoolInfo")
    m = m.select(
        floor_to("received_at", 60).alias("minute"),
        "received_at",
        "frame_id",
        J.number(J.field(F.col("obj"), "$.size")).cast("long").alias("size"),
        J.number(J.field(F.col("obj"), "$.bytes")).cast("long").alias("bytes"),
        J.number(J.field(F.col("msg"), "$.vBytesPerSecond")).alias("vbytes_per_second"),
    )
    last = m.groupBy("minute").agg(
        F.max_by(F.struct("size", "bytes", "vbytes_per_second"), F.struct("received_at", "frame_id")).alias("l")
    )
    return last.select("minute", "l.size", "l.bytes", "l.vbytes_per_second")


def fee_frames(parsed: DataFrame) -> DataFrame:
    """Frames with a `fees` object holding numeric fastestFee and hourFee."""
    f = M.channel(parsed, "fees")
    f = f.select(
        "frame_id",
        "received_at",
        J.number(J.field(F.col("obj"), "$.fastestFee")).alias("fastest"),
        J.number(J.field(F.col("obj"), "$.hourFee")).alias("hour_fee"),
    )
    return f.filter(F.col("fastest").isNotNull() & F.col("hour_fee").isNotNull())


def fee_window_stats(fees: DataFrame, minutes: int = 10) -> DataFrame:
    """Fee statistics per tumbling window of receive time (epoch-aligned)."""
    w = fees.groupBy(F.window("received_at", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fastest").alias("min_fastest"),
        F.avg("fastest").alias("avg_fastest"),
        F.max("fastest").alias("max_fastest"),
        F.avg("hour_fee").alias("avg_hour"),
    )
    return w.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "n", "min_fastest", "avg_fastest", "max_fastest", "avg_hour",
    )


def mempool_fee_windows_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fee_window_stats(fee_frames(frames_table(spark, tables_dir)))


def channel_counts(parsed: DataFrame) -> DataFrame:
    """Frames per hour and top-level key; rejected frames count under key NULL.

    Written as a single projection so it runs unchanged on a stream.
    """
    keys = F.when(F.col("rejected"), F.array(F.lit(None).cast("string"))).otherwise(
        F.map_keys(J.as_map(F.col("msg")))
    )
    k = parsed.select(F.date_trunc("hour", "received_at").alias("hour"), F.explode(keys).alias("key"))
    return k.groupBy("hour", "key").agg(F.count(F.lit(1)).alias("n_frames"))


def mempool_channel_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_counts(frames_table(spark, tables_dir))


def conversion_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed USD conversion rates against the latest spot price known when the frame arrived."""
    c = M.channel(frames_table(spark, tables_dir), "conversions")
    c = c.select("frame_id", "received_at", J.number(J.field(F.col("obj"), "$.USD")).alias("feed_usd")).filter(
        F.col("feed_usd").isNotNull()
    )
    spot = spot_bitcoin_usd(load_table(spark, tables_dir, "spot_responses"))
    j = asof_backward(
        c,
        spot,
        by=[],
        left_time="received_at",
        right_time="fetched_at",
        right_order=["poll_id"],
        right_values=["price"],
        bucket_seconds=KEYLESS_BUCKET_SECONDS,
    )
    return j.select(
        "frame_id",
        "received_at",
        "feed_usd",
        F.col("price").alias("spot_usd"),
        (F.try_divide(F.col("feed_usd"), F.col("price")) - F.lit(1.0)).alias("gap"),
    )
