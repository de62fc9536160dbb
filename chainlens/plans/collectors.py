"""Collector health across all landed API responses and pages, and a quarantine for unusable ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..session import load_table

# Landed response tables and the column identifying a response in each.
RESPONSE_SOURCES = (
    ("spot_responses", "poll_id"),
    ("history_responses", "response_id"),
    ("btc_recent_responses", "response_id"),
    ("btc_tx_responses", "response_id"),
    ("eth_tx_pages", "page_id"),
)


def collector_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of landed responses per source and HTTP status; each id counts once."""
    parts = []
    for name, idc in RESPONSE_SOURCES:
        t = load_table(spark, tables_dir, name).select(
            F.lit(name).alias("source"), F.col(idc).alias("id"), "fetched_at", "status_code"
        )
        parts.append(t.dropDuplicates(["id"]))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("source", F.to_date("fetched_at").alias("day"), "status_code").agg(F.count(F.lit(1)).alias("n"))


# Sources whose bodies are JSON, with their id and time columns and the character that opens a usable body.
JSON_SOURCES = {
    "spot_responses": ("poll_id", "fetched_at", "{"),
    "history_responses": ("response_id", "fetched_at", "{"),
    "btc_recent_responses": ("response_id", "fetched_at", "["),
    "btc_tx_responses": ("response_id", "fetched_at", "{"),
    "mempool_frames": ("frame_id", "received_at", "{"),
}
REJECT_SCHEMA = "id bigint, ts timestamp, reason string, body string, source string, day date, load string"


def rejected(records: DataFrame, source: str) -> DataFrame:
    """Records of a landed table or stream whose body can't be used, once per id, with the reason.

    Objects that repeat a key count as malformed, because readers differ on
    which of the values holds.
    """
    id_column, time, opening = JSON_SOURCES[source]
    failed = F.coalesce(F.col("status_code") != 200, F.lit(True)) if "status_code" in records.columns else F.lit(False)
    usable = F.ltrim(F.translate("body", "\t\r\n", "   ")).startswith(opening)
    reason = F.when(failed, "status").when(~J.is_document(F.col("body")), "malformed").when(~usable, "wrong_type")
    rows = records.select(
        F.lit(source).alias("source"), F.col(id_column).alias("id"), F.col(time).alias("ts"), reason.alias("reason"), "body"
    )
    return rows.filter("reason is not null").dropDuplicates(["id"])


def quarantine(rows: DataFrame, path: str, load: str) -> None:
    """Write rejects partitioned by source and day; writing the same `load` again replaces its rows."""
    dated = rows.withColumn("day", F.to_date("ts")).withColumn("load", F.lit(load))
    writer = dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("source", "day", "load").parquet(path)
