"""Alerts on Bitcoin and Ethereum transactions that are worth a lot when first seen.

Streaming state keeps the first sighting of every transaction and one row per
price poll.  What a batch changes lands by day, and only days whose
transactions or prices changed are valued again.  Late sightings and late
prices thus correct or withdraw alerts.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import json as J
from ..operators.asof import KEYLESS_BUCKET_SECONDS, asof_backward
from ..plans.onchain import CHAINS, SATOSHIS, chain_prices
from ..session import run_folder
from ..sources import bitcoin as B
from ..sources.ethereum import eth_transactions
from .jobs import land_by_day, landed_stream, replay_partitions, start_batches

SOURCES = ("btc_recent_responses", "mempool_frames", "eth_tx_pages", "spot_responses")
TRANSACTION = ("chain", "txid")
VALUED = "chain string, txid string, seen_at timestamp, amount double, price double, value_usd double, day date"


def listed_sightings(responses: DataFrame) -> DataFrame:
    """Elements of valid mempool lists."""
    return B.list_entries(B.decode_lists(responses)).select("txid", F.col("fetched_at").alias("seen_at"), (F.col("value") / SATOSHIS).alias("amount"))


def feed_sightings(frames: DataFrame) -> DataFrame:
    """Transactions that feed frames announce; elements without a text txid and an integer value are skipped."""
    each = frames.select("received_at", F.explode(J.as_array(J.field(J.parse("body"), "$.transactions"))).alias("_e"))
    txid, value = J.string(J.field(F.col("_e"), "$.txid")), J.integer(J.field(F.col("_e"), "$.value"))
    return each.select(txid.alias("txid"), F.col("received_at").alias("seen_at"), (value / SATOSHIS).alias("amount"))


def page_sightings(pages: DataFrame) -> DataFrame:
    """Valid rows of explorer pages."""
    # Rows keep their page's id, so with the fetch time as id they need no join back to the pages.
    timed = pages.select(F.unix_micros("fetched_at").alias("page_id"), "html")
    valid = eth_transactions(timed).filter("error is null")
    return valid.select("txid", F.timestamp_micros("page_id").alias("seen_at"), F.col("amount").cast("double").alias("amount"))


def first_seen(lists: DataFrame, frames: DataFrame, pages: DataFrame, spot: DataFrame) -> DataFrame:
    """The first sighting of every transaction, ties to the larger amount, and each poll's prices (kind 'price')."""
    bitcoin, ethereum = CHAINS
    sighted = [(bitcoin, listed_sightings(lists)), (bitcoin, feed_sightings(frames)), (ethereum, page_sightings(pages))]
    rows = [
        s.filter("txid is not null and amount is not null").select(
            F.lit(chain).alias("chain"), F.lit("transaction").alias("kind"), F.col("txid").alias("id"), "seen_at", "amount"
        )
        for chain, s in sighted
    ]
    polled = chain_prices(spot).select(
        "chain", F.lit("price").alias("kind"), F.col("poll_id").cast("string").alias("id"),
        F.col("polled_at").alias("seen_at"), F.col("price").alias("amount"),
    )
    first = F.min(F.struct("seen_at", (-F.col("amount")).alias("less"))).alias("first")
    both = reduce(DataFrame.unionByName, [*rows, polled]).groupBy("chain", "kind", "id").agg(first)
    return both.select("chain", "kind", "id", "first.seen_at", (-F.col("first.less")).alias("amount"))


def days_by_chain(rows: DataFrame) -> dict[str, list[dt.date]]:
    """The calendar days on which each chain has rows, in order."""
    found: dict[str, list[dt.date]] = {chain: [] for chain in CHAINS}
    for r in rows.select("chain", "day").distinct().orderBy("day").collect():
        found[r.chain].append(r.day)
    return found


def days_to_value(seen: list[dt.date], new: list[dt.date], priced: list[dt.date], repriced: list[dt.date]) -> tuple[set, set]:
    """Days of one chain whose transactions need a value again, and the days that hold their prices.

    A price holds until the next one, so a new price reaches to the next day with prices.
    """
    days = set(new)
    for day in repriced:
        after = bisect_right(priced, day)
        until = bisect_right(seen, priced[after]) if after < len(priced) else len(seen)
        days.update(seen[bisect_left(seen, day):until])
    before = {priced[i - 1] for i in (bisect_left(priced, day) for day in days) if i}
    return days, days.intersection(priced) | before


def start_large_transaction_job(lists: DataFrame, frames: DataFrame, pages: DataFrame, spot: DataFrame, folder: str, checkpoint: str,
                                trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Keep every transaction's value at its first sighting current under `folder`."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            transactions = batch.filter("kind = 'transaction'").select("chain", F.col("id").alias("txid"), "seen_at", "amount")
            polls = batch.filter("kind = 'price'").select("chain", F.col("id").cast("long").alias("poll_id"), "seen_at", F.col("amount").alias("price"))
            new = days_by_chain(land_by_day(transactions, "seen_at", f"{folder}/seen", batch_id))
            repriced = days_by_chain(land_by_day(polls, "seen_at", f"{folder}/prices", batch_id))
        finally:
            batch.unpersist()
        seen = spark.read.schema("chain string, txid string, seen_at timestamp, amount double, day date").parquet(f"{folder}/seen")
        prices = spark.read.schema("chain string, poll_id bigint, seen_at timestamp, price double, day date").parquet(f"{folder}/prices")
        known, priced = days_by_chain(seen), days_by_chain(prices)
        chosen = [days_to_value(known[c], new[c], priced[c], repriced[c]) for c in CHAINS]
        # Partitions hold both chains, so a day is valued for both.
        days = set().union(*(days for days, _ in chosen))
        if not days:
            return
        needed = set().union(*(days_to_value([], sorted(days), priced[c], [])[1] for c in CHAINS))
        first = F.min(F.struct("seen_at", (-F.col("amount")).alias("less"))).alias("first")
        firsts = seen.filter(F.col("day").isin(*days)).groupBy("day", *TRANSACTION).agg(first)
        valued = asof_backward(
            firsts.select("day", *TRANSACTION, "first.seen_at", (-F.col("first.less")).alias("amount")),
            prices.filter(F.col("day").isin(*needed)).withColumnRenamed("seen_at", "polled_at"),
            by=["chain"], left_time="seen_at", right_time="polled_at", right_order=["poll_id"], right_values=["price"],
            bucket_seconds=KEYLESS_BUCKET_SECONDS,
        ).withColumn("value_usd", F.col("amount") * F.col("price"))
        valued.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/valued")

    changed = first_seen(lists, frames, pages, spot)
    return start_batches(changed, checkpoint, run, mode="update", trigger=trigger, state_partitions=state_partitions)


def read_alerts(spark: SparkSession, folder: str, threshold: float) -> DataFrame:
    """The alerts that stand: transactions worth at least `threshold` US dollars when first seen."""
    valued = spark.read.schema(VALUED).parquet(f"{folder}/valued")
    # A late sighting on an earlier day leaves the row of the later day behind, so the first row of each
    # transaction decides; only those with any large value are looked at.
    large = valued.filter(F.col("value_usd") >= threshold).select(*TRANSACTION).distinct()
    first = F.min_by(F.struct("seen_at", "amount", "price", "value_usd"), "seen_at").alias("first")
    firsts = valued.join(large, list(TRANSACTION), "left_semi").groupBy(*TRANSACTION).agg(first)
    return firsts.select(*TRANSACTION, "first.*").filter(F.col("value_usd") >= threshold)


def large_transaction_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None, threshold: float = 100_000,
                             max_files: int | None = None) -> DataFrame:
    """Transactions worth at least `threshold` US dollars at their first sighting, from everything landed."""
    root = folder or run_folder(spark, "large_transaction_alerts")
    tables = [landed_stream(spark, tables_dir, name, max_files) for name in SOURCES]
    start_large_transaction_job(*tables, root, f"{root}/checkpoint", state_partitions=replay_partitions(spark)).awaitTermination()
    return read_alerts(spark, root, threshold)
