"""Bitcoin and Ethereum side by side: one transaction table and an hourly overview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..operators.asof import KEYLESS_BUCKET_SECONDS, asof_backward
from ..session import load_table, run_folder
from ..sources import bitcoin as B
from . import bitcoin, ethereum, mempool, prices

CHAINS = ("bitcoin", "ethereum")
SATOSHIS = 1e8


def chain_prices(spot_responses: DataFrame) -> DataFrame:
    """US-dollar prices of both coins as polled: chain, poll_id, polled_at, price."""
    body = spot_responses.filter("status_code = 200").select("poll_id", "fetched_at", J.parse("body").alias("_v"))
    each = F.array(*[F.struct(F.lit(c).alias("chain"), J.number(J.field(F.col("_v"), f"$.{c}.usd")).alias("price")) for c in CHAINS])
    return body.select("poll_id", F.col("fetched_at").alias("polled_at"), F.inline(each)).filter("price is not null")


def bitcoin_transactions(latest: DataFrame) -> DataFrame:
    """Latest details (see `bitcoin.latest_details`) in the common columns."""
    total = F.aggregate("tx.vout", F.lit(0).cast("long"), lambda sum_, out: sum_ + out.getField("value"))
    return latest.select(
        F.lit("bitcoin").alias("chain"), "txid", F.col("first_fetched").alias("seen_at"),
        F.col("tx.status.block_height").alias("block"),
        (total / SATOSHIS).alias("amount"), (F.col("tx.fee") / SATOSHIS).alias("fee"),
    )


def ethereum_transactions(rows: DataFrame) -> DataFrame:
    """Valid page rows (see `ethereum.valid_rows`) in the common columns, one per txid."""
    return ethereum.unique_transactions(rows).select(
        F.lit("ethereum").alias("chain"), "txid", F.col("first_fetched").alias("seen_at"),
        F.col("blockno").alias("block"), "amount", "fee",
    )


def chain_transactions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All collected transactions in one table, valued at the price known when first seen.

    The table is written as a whole, one partition per chain, so that loading
    it again into the same `folder` replaces transactions and repeats none.
    """
    both = bitcoin_transactions(bitcoin.latest_details(bitcoin.details_table(spark, tables_dir))).unionByName(
        ethereum_transactions(ethereum.valid_rows(spark, tables_dir))
    )
    priced = asof_backward(
        both,
        chain_prices(load_table(spark, tables_dir, "spot_responses")),
        by=["chain"],
        left_time="seen_at",
        right_time="polled_at",
        right_order=["poll_id"],
        right_values=["price"],
        bucket_seconds=KEYLESS_BUCKET_SECONDS,
    )
    valued = priced.withColumn("value_usd", F.col("amount") * F.col("price")).withColumn("fee_usd", F.col("fee") * F.col("price"))
    path = folder or run_folder(spark, "chain_transactions")
    valued.write.mode("overwrite").partitionBy("chain").parquet(path)
    return spark.read.schema(valued.schema).parquet(path).select(valued.columns)


def chain_market_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices, mempool, fees, blocks and transactions seen, one row per hour without gaps."""

    def hour(time: str):
        return F.date_trunc("hour", time).alias("hour")

    quotes = prices.spot_quotes(spark, tables_dir).filter(F.col("coin").isin(*CHAINS) & (F.col("currency") == "usd"))
    latest = [F.max_by("price", F.when(F.col("coin") == c, F.struct("ts", "poll_id"))) for c in CHAINS]
    sizes = mempool.mempool_size_series(spark, tables_dir).filter("size is not null")
    frames = mempool.fee_frames(mempool.frames_table(spark, tables_dir))
    listed = B.list_entries(bitcoin.lists_table(spark, tables_dir)).select(hour("fetched_at"), "txid").distinct()
    shown = ethereum.valid_rows(spark, tables_dir).select(hour("fetched_at"), "txid").distinct()
    parts = [
        quotes.groupBy(hour("ts")).agg(latest[0].alias("btc_usd"), latest[1].alias("eth_usd")),
        sizes.groupBy(hour("minute")).agg(F.max_by("size", "minute").alias("mempool_txs")),
        frames.groupBy(hour("received_at")).agg(F.avg("fastest").alias("fastest_fee")),
        mempool.mempool_block_series(spark, tables_dir).groupBy(hour("first_received")).agg(F.count("*").alias("n_blocks")),
        listed.groupBy("hour").agg(F.count("*").alias("n_btc")),
        shown.groupBy("hour").agg(F.count("*").alias("n_eth")),
    ]
    columns = [c for part in parts for c in part.columns if c != "hour"]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    hours = merged.filter("hour is not null").groupBy("hour").agg(*[F.max(c).alias(c) for c in columns])
    # One row per hour is left, few enough to look for gaps in one ordered pass.
    following = F.coalesce(F.lead("hour").over(Window.orderBy("hour")), F.expr("hour + interval 1 hour"))
    filled = hours.withColumn("_next", following).select(
        F.posexplode(F.expr("sequence(hour, _next - interval 1 hour, interval 1 hour)")).alias("_gap", "_hour"), *columns
    )
    return filled.select(
        F.col("_hour").alias("hour"),
        *[
            F.coalesce(F.when(F.col("_gap") == 0, F.col(c)), F.lit(0) if c.startswith("n_") else F.lit(None)).alias(c)
            for c in columns
        ],
    )
