"""Ethereum explorer pages: parsed transactions and what is derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import text as T
from ..operators.topk import top_k
from ..session import load_table
from ..sources import ethereum as E
from ..sources.html import find_elements


def eth_page_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed transactions of every explorer page, a row error instead of a failed page."""
    return E.eth_transactions(load_table(spark, tables_dir, "eth_tx_pages"))


def write_transactions(rows: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Valid rows to one table and error rows to a quarantine table."""
    rows.filter(F.col("error").isNull()).write.mode("overwrite").parquet(valid_path)
    rows.filter(F.col("error").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def html_find_all(spark: SparkSession, tables_dir: str, tag: str = "a", attribute: str | None = "title",
                  value: str | None = "Copy Address") -> DataFrame:
    """Elements with a tag (and optionally one attribute value) in every landed page, in document order."""
    return find_elements(load_table(spark, tables_dir, "eth_tx_pages"), tag, attribute, value)


def valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid parsed rows with their page's fetch time."""
    pages = load_table(spark, tables_dir, "eth_tx_pages")
    tx = E.eth_transactions(pages).filter(F.col("error").isNull())
    return tx.join(pages.select("page_id", "fetched_at"), on="page_id")


def unique_transactions(rows: DataFrame) -> DataFrame:
    """One row per txid: the one of lowest (page_id, pos), and when a page first showed the txid."""
    cols = [c for c in rows.columns if c != "txid"]
    first = F.min("fetched_at").alias("first_fetched")
    best = rows.groupBy("txid").agg(F.min_by(F.struct(*cols), F.struct("page_id", "pos")).alias("_r"), first)
    return best.select("txid", "first_fetched", *[F.col("_r").getField(c).alias(c) for c in cols])


def eth_address_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address: transactions sent and received, ETH moved each way and fees paid."""
    tx = unique_transactions(valid_rows(spark, tables_dir))
    sides = tx.select(
        F.inline(
            F.array(
                F.struct(F.lower("from_id").alias("address"), F.lit(1).alias("s"), F.lit(0).alias("r"),
                         F.col("amount").alias("out"), F.lit(None).cast("double").alias("inc"), F.col("fee").alias("fee")),
                F.struct(F.lower("to_id").alias("address"), F.lit(0).alias("s"), F.lit(1).alias("r"),
                         F.lit(None).cast("double").alias("out"), F.col("amount").alias("inc"), F.lit(None).cast("double").alias("fee")),
            )
        )
    )
    agg = sides.groupBy("address").agg(
        F.sum("s").cast("long").alias("n_sent"),
        F.sum("r").cast("long").alias("n_received"),
        F.coalesce(F.sum("out"), F.lit(0.0)).alias("eth_sent"),
        F.coalesce(F.sum("inc"), F.lit(0.0)).alias("eth_received"),
        F.coalesce(F.sum("fee"), F.lit(0.0)).alias("fees_paid"),
    )
    return agg


def eth_label_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable name of each address: its most frequent label on explorer pages."""
    rows = valid_rows(spark, tables_dir)
    pairs = rows.select(
        "fetched_at",
        F.inline(
            F.array(
                F.struct(F.lower("from_id").alias("address"), F.col("from_name").alias("name")),
                F.struct(F.lower("to_id").alias("address"), F.col("to_name").alias("name")),
            )
        ),
    ).filter(F.col("name").isNotNull() & (F.col("name") != ""))
    per = pairs.groupBy("address", "name").agg(F.count(F.lit(1)).alias("n"), F.max("fetched_at").alias("last"))
    ranked = per.withColumn("_k", F.struct("n", "last"))
    top = ranked.groupBy("address").agg(F.max("_k").alias("_k"), F.count(F.lit(1)).alias("n_names"), F.sum("n").cast("long").alias("n_seen"))
    label = ranked.join(top.select("address", "_k"), on=["address", "_k"]).groupBy("address").agg(F.min("name").alias("label"))
    return top.join(label, on="address").select("address", "label", "n_names", "n_seen")


def eth_top_recipients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per day, the k addresses receiving the most transactions, with the ETH received."""
    tx = unique_transactions(valid_rows(spark, tables_dir))
    per = tx.groupBy(F.to_date("fetched_at").alias("day"), F.lower("to_id").alias("address")).agg(
        F.count_distinct("txid").alias("n_tx"), F.sum("amount").alias("eth_received")
    )
    ranked = top_k(per, groups=["day"], order=[F.desc("n_tx"), F.asc("address")], k=k, split_on="address")
    return ranked.select("day", F.col("rank").cast("int"), "address", "n_tx", "eth_received")


def eth_block_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per block number: transactions, ETH moved, fees, and when the block was first seen."""
    rows = valid_rows(spark, tables_dir)
    seen = rows.groupBy("blockno").agg(F.min("fetched_at").alias("first_seen"))
    tx = unique_transactions(rows)
    agg = tx.groupBy("blockno").agg(
        F.count(F.lit(1)).alias("n_tx"), F.sum("amount").alias("total_amount"), F.sum("fee").alias("total_fee")
    )
    return agg.join(seen, on="blockno").select("blockno", "n_tx", "total_amount", "total_fee", "first_seen")


def eth_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of transactions per called method (white space stripped, case kept)."""
    tx = unique_transactions(valid_rows(spark, tables_dir))
    return tx.groupBy(F.to_date("fetched_at").alias("day"), T.strip(F.col("method")).alias("method")).agg(
        F.count(F.lit(1)).alias("n_tx")
    )


def eth_implied_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ETH price implied by explorer rows (USD value / ETH amount) against the spot price."""
    rows = valid_rows(spark, tables_dir).filter((F.col("amount") > 0) & F.col("value").isNotNull())
    tx = unique_transactions(rows)
    per = tx.groupBy(F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.median(F.col("value") / F.col("amount")).alias("implied_price"),
    )
    spot = load_table(spark, tables_dir, "spot_responses").filter(F.col("status_code") == 200)
    spot = spot.dropDuplicates(["poll_id"]).select(
        "fetched_at", J.number(J.field(J.parse("body"), "$.ethereum.usd")).alias("p")
    ).filter(F.col("p").isNotNull())
    sp = spot.groupBy(F.date_trunc("hour", "fetched_at").alias("hour")).agg(F.avg("p").alias("spot_price"))
    j = per.join(sp, on="hour", how="left")
    return j.select("hour", "n", "implied_price", "spot_price", (F.try_divide(F.col("implied_price"), F.col("spot_price")) - 1).alias("gap"))
