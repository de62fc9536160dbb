"""Session helpers: table loading and the shared working folder."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# The landed tables this package reads, by name.
TABLES = (
    "price_messages",
    "spot_responses",
    "history_responses",
    "btc_recent_responses",
    "btc_tx_responses",
    "eth_tx_pages",
    "mempool_frames",
    "send_log",
    "op_timings",
    "scrape_samples",
)


def use_utc(spark: SparkSession) -> None:
    """All day and hour boundaries in this package are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or folder named `<name>.parquet`)."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's `spark.checkpoint.dir` (or the SparkContext's
    checkpoint dir).  Without either, a local session gets a private folder,
    registered as its checkpoint dir; on a cluster this is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        master = sc.master if sc is not None else "remote"
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = tempfile.mkdtemp(prefix="chainlens-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        if sc is not None:
            sc.setCheckpointDir(root)
        else:
            spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Spread rows that are costly to process over all cores when the scan is narrow.

    A small landed table is often a single file and scans as one task, which
    leaves a parse-heavy step (HTML pages, large JSON bodies) on one core.
    When the input has fewer partitions than the cluster has cores it is
    hash-partitioned (by `key`) into as many partitions as there are cores,
    at most `spark.sql.shuffle.partitions`; a large input already arrives in
    many splits and is left as it is, without a shuffle.
    """
    if df.isStreaming:
        return df  # micro-batches are sized by the source
    sc = _context(df.sparkSession)
    if sc is None:
        return df
    target = min(sc.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)
