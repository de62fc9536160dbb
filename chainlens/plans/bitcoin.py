"""Bitcoin mempool listings, transaction details and what is derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.timeutil import seconds_between
from ..operators.asof import KEYLESS_BUCKET_SECONDS, asof_backward
from ..operators.components import connected_components
from ..session import load_table, run_folder
from ..sources import bitcoin as B


def latest_details(validated: DataFrame) -> DataFrame:
    """The latest valid detail of every txid (the body's txid), by fetched_at then response_id.

    Takes responses with `reason` and `body_txid` (see `validate_details`).
    The pick carries the raw body through a map-side-combined `max_by`, so a
    txid fetched many times never gathers its copies in one task, and only
    the winners are cast to the typed nested transaction.  `first_fetched` is
    the time of the txid's first valid detail.
    """
    # Invalid rows get a NULL ordering, which max_by skips.  (A filter here
    # would be pushed below the repartition that spreads a narrow input and
    # run the validation twice, once on a single task.)
    valid_order = F.when(F.col("reason").isNull(), F.struct("fetched_at", "response_id"))
    best = validated.groupBy(F.col("body_txid").alias("txid")).agg(
        F.max_by(F.struct("response_id", "fetched_at", "body"), valid_order).alias("_d"),
        F.min(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("first_fetched"),
    ).filter(F.col("_d").isNotNull())
    return best.select("txid", "_d.response_id", "_d.fetched_at", "first_fetched", B.typed_detail(J.parse(F.col("_d.body"))).alias("tx"))


def details_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.validate_details(load_table(spark, tables_dir, "btc_tx_responses"))


def lists_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.decode_lists(load_table(spark, tables_dir, "btc_recent_responses"))


@dataclass
class MempoolCollection:
    """Outputs of one collection run."""

    rows: DataFrame  # one row per listed entry with a valid detail
    transactions: DataFrame  # the latest valid nested transaction per txid
    rejected: DataFrame  # rejected list and detail responses with a reason
    missing: DataFrame  # listed txids without a valid detail
    decoded: tuple[DataFrame, ...] = ()  # persisted decoded inputs, released by release()

    def release(self) -> None:
        for df in self.decoded:
            df.unpersist()


def collect_mempool(lists: DataFrame, details: DataFrame) -> MempoolCollection:
    """Join valid mempool listings to the latest valid detail of each txid."""
    # Decoded once and reused by the four outputs (spilled to disk when large).
    dl = B.decode_lists(lists).persist(StorageLevel.MEMORY_AND_DISK)
    dd = B.validate_details(details).persist(StorageLevel.MEMORY_AND_DISK)
    entries = B.list_entries(dl)
    latest = latest_details(dd)
    tx = F.col("tx")
    rows = entries.join(latest.select("txid", "tx"), on="txid", how="inner").select(
        "response_id",
        "pos",
        "txid",
        "vsize",
        tx.getField("fee").alias("fee"),
        tx.getField("version").alias("version"),
        tx.getField("locktime").alias("locktime"),
        tx.getField("size").alias("size"),
        tx.getField("weight").alias("weight"),
        F.size(tx.getField("vin")).alias("n_inputs"),
        F.size(tx.getField("vout")).alias("n_outputs"),
        F.aggregate(tx.getField("vout"), F.lit(0).cast("long"), lambda acc, o: acc + o.getField("value")).alias(
            "output_value"
        ),
        tx.getField("status").getField("confirmed").alias("confirmed"),
        tx.getField("status").getField("block_height").alias("block_height"),
        F.timestamp_seconds(tx.getField("status").getField("block_time")).alias("block_time"),
    )
    rejected = dl.filter(F.col("reason").isNotNull()).select(
        F.lit("btc_recent_responses").alias("source"), "response_id", "fetched_at", "status_code", "reason", "body"
    ).unionByName(
        dd.filter(F.col("reason").isNotNull()).select(
            F.lit("btc_tx_responses").alias("source"), "response_id", "fetched_at", "status_code", "reason", "body"
        )
    )
    missing = (
        entries.join(latest.select("txid"), on="txid", how="left_anti")
        .groupBy("txid")
        .agg(F.count(F.lit(1)).alias("n_listings"), F.min("fetched_at").alias("first_listed"))
    )
    return MempoolCollection(rows, latest, rejected, missing, (dl, dd))


def write_collection(c: MempoolCollection, folder: str) -> None:
    """Write the four outputs under `folder` (transactions, rows, rejected, missing)."""
    c.transactions.write.mode("overwrite").parquet(f"{folder}/transactions")
    c.rows.write.mode("overwrite").parquet(f"{folder}/rows")
    c.rejected.write.mode("overwrite").parquet(f"{folder}/rejected")
    c.missing.write.mode("overwrite").parquet(f"{folder}/missing")


def btc_mempool_transactions(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Collect listings with their full transactions; quarantine rejects; report missing details."""
    out = folder or run_folder(spark, "btc_mempool")
    c = collect_mempool(
        load_table(spark, tables_dir, "btc_recent_responses"), load_table(spark, tables_dir, "btc_tx_responses")
    )
    try:
        write_collection(c, out)
    finally:
        c.release()
    return spark.read.parquet(f"{out}/rows")


def btc_tx_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per input of each transaction's latest valid detail."""
    d = latest_details(details_table(spark, tables_dir))
    e = d.select("txid", F.posexplode("tx.vin").alias("pos", "i"))
    return e.select(
        "txid",
        F.col("pos").cast("int").alias("pos"),
        F.col("i.txid").alias("prev_txid"),
        F.col("i.vout").alias("prev_vout"),
        F.col("i.prevout.value").alias("value"),
        F.col("i.prevout.scriptpubkey_address").alias("address"),
        F.col("i.prevout.scriptpubkey_type").alias("script_type"),
        F.col("i.is_coinbase").alias("is_coinbase"),
        F.col("i.sequence").alias("sequence"),
        F.size("i.witness").alias("n_witness"),
    )


def tx_outputs(latest: DataFrame) -> DataFrame:
    e = latest.select("txid", "fetched_at", "tx.status.confirmed", F.posexplode("tx.vout").alias("pos", "o"))
    return e.select(
        "txid",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("o.value").alias("value"),
        F.col("o.scriptpubkey_type").alias("script_type"),
        F.col("o.scriptpubkey_address").alias("address"),
        "confirmed",
    )


def btc_tx_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per output of each transaction's latest valid detail."""
    return tx_outputs(latest_details(details_table(spark, tables_dir))).drop("fetched_at")


def btc_output_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count and value of outputs per script type."""
    o = tx_outputs(latest_details(details_table(spark, tables_dir)))
    return o.groupBy(F.to_date("fetched_at").alias("day"), "script_type").agg(
        F.count(F.lit(1)).alias("n_outputs"),
        F.count_distinct("txid").alias("n_tx"),
        F.sum("value").alias("total_value"),
    )


def btc_top_receivers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k addresses receiving the most value over all collected transactions."""
    o = tx_outputs(latest_details(details_table(spark, tables_dir))).filter(F.col("address").isNotNull())
    per = o.groupBy("address").agg(
        F.sum("value").alias("total_value"),
        F.count(F.lit(1)).alias("n_outputs"),
        F.count_distinct("txid").alias("n_tx"),
    )
    # A global top-k: each partition keeps its own best k before the final merge.
    top = per.orderBy(F.desc("total_value"), "address").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("total_value"), "address"))
    )
    return ranked.select(F.col("rank").cast("int"), "address", "total_value", "n_outputs", "n_tx")


def btc_confirmation_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time from a transaction's first mempool listing to its block time."""
    entries = B.list_entries(lists_table(spark, tables_dir))
    first = entries.groupBy("txid").agg(F.min("fetched_at").alias("first_listed"))
    d = B.validate_details(load_table(spark, tables_dir, "btc_tx_responses"))
    v = J.parse(F.col("body"))
    d = d.select(
        "body_txid", "fetched_at", "response_id", "reason",
        J.boolean(J.field(v, "$.status.confirmed")).alias("confirmed"),
        J.integer(J.field(v, "$.status.block_time")).alias("block_time"),
        J.integer(J.field(v, "$.status.block_height")).alias("block_height"),
    )
    usable = F.col("reason").isNull() & F.coalesce(F.col("confirmed"), F.lit(False)) & F.col("block_time").isNotNull()
    conf = d.groupBy(F.col("body_txid").alias("txid")).agg(
        F.max_by(F.struct("block_time", "block_height"), F.when(usable, F.struct("fetched_at", "response_id"))).alias("s")
    ).filter(F.col("s").isNotNull())
    j = first.join(conf, on="txid")
    bt = F.timestamp_seconds(F.col("s.block_time"))
    return j.select(
        "txid",
        "first_listed",
        bt.alias("block_time"),
        F.col("s.block_height").alias("block_height"),
        seconds_between(bt, "first_listed").alias("latency_seconds"),
    )


def spot_bitcoin_usd(spot_responses: DataFrame) -> DataFrame:
    """(poll_id, fetched_at, price) of successful spot responses with a numeric bitcoin.usd."""
    v = J.parse("body")
    ok = spot_responses.filter(F.col("status_code") == 200).select("poll_id", "fetched_at", v.alias("_v"))
    p = J.number(J.field(F.col("_v"), "$.bitcoin.usd"))
    return ok.select("poll_id", "fetched_at", p.alias("price")).filter(F.col("price").isNotNull())


def btc_tx_value_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed transaction valued in USD at the latest Bitcoin spot price known at fetch time."""
    entries = B.list_entries(lists_table(spark, tables_dir))
    responses = entries.select("response_id", "fetched_at").distinct()
    spot = spot_bitcoin_usd(load_table(spark, tables_dir, "spot_responses"))
    priced = asof_backward(
        responses,
        spot,
        by=[],
        left_time="fetched_at",
        right_time="fetched_at",
        right_order=["poll_id"],
        right_values=["price"],
        bucket_seconds=KEYLESS_BUCKET_SECONDS,
    )
    j = entries.join(priced.select("response_id", "price"), on="response_id", how="left")
    return j.select(
        "response_id",
        "pos",
        "txid",
        "price",
        (F.col("value") / F.lit(1e8) * F.col("price")).alias("value_usd"),
        (F.col("fee") / F.lit(1e8) * F.col("price")).alias("fee_usd"),
        F.try_divide(F.col("fee").cast("double"), F.col("vsize").cast("double")).alias("fee_rate"),
    )


def btc_fee_rate_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median, p90 and p99 fee rates of listed transactions.

    Each (day, txid) counts once, by its first listing that day.
    """
    e = B.list_entries(lists_table(spark, tables_dir)).withColumn("day", F.to_date("fetched_at"))
    first = e.groupBy("day", "txid").agg(
        F.min_by(F.struct("fee", "vsize"), F.struct("fetched_at", "response_id", "pos")).alias("f")
    )
    rates = first.filter(F.col("f.vsize") != 0).select(
        "day", (F.col("f.fee").cast("double") / F.col("f.vsize").cast("double")).alias("rate")
    )
    q = rates.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def btc_distinct_txids_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct txids listed per day (HyperLogLog++), with the exact listing count."""
    e = B.list_entries(lists_table(spark, tables_dir))
    return e.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.approx_count_distinct("txid", rsd).alias("distinct_txids"),
        F.count(F.lit(1)).alias("listings"),
    )


def btc_address_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of input addresses spent together in one transaction, transitively.

    Each transaction links its input addresses to its least input address
    (a star, not all pairs); the clusters are the connected components.
    """
    d = latest_details(details_table(spark, tables_dir))
    # A transaction's inputs are one array in its row, so its distinct input
    # addresses and their least one (the hub) need no shuffle.
    addrs = F.array_distinct(F.filter(F.transform("tx.vin", lambda i: i.getField("prevout").getField("scriptpubkey_address")),
                                      lambda a: a.isNotNull()))
    per_tx = d.select(addrs.alias("a")).filter(F.size("a") > 0)
    edges = per_tx.select(F.explode("a").alias("src"), F.array_min("a").alias("dst"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, on="component").select(
        F.col("node").alias("address"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def btc_tx_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine view: every rejected list or detail response with the reason it was rejected."""
    lists = B.decode_lists(load_table(spark, tables_dir, "btc_recent_responses"))
    details = B.validate_details(load_table(spark, tables_dir, "btc_tx_responses"))
    cols = ["response_id", "fetched_at", "status_code", "reason"]
    return lists.filter(F.col("reason").isNotNull()).select(F.lit("btc_recent_responses").alias("source"), *cols).unionByName(
        details.filter(F.col("reason").isNotNull()).select(F.lit("btc_tx_responses").alias("source"), *cols)
    )
