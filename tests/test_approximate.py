"""Approximate aggregates stay within their stated error against exact answers."""

import numpy as np
from pyspark.sql import functions as F

from chainlens.plans import bitcoin, health
from chainlens.sources import bitcoin as B

from .conftest import data_dir


def _rank_ok(values, q, reported, tol=0.01):
    v = np.sort(np.asarray(values))
    n = len(v)
    ranks = np.nonzero(v == reported)[0]
    return len(ranks) > 0 and np.any(np.abs(ranks + 1 - q * n) <= tol * n + 1)


def test_fee_rate_quantiles(spark):
    d = data_dir("sf0.1")
    e = B.list_entries(bitcoin.lists_table(spark, d)).withColumn("day", F.to_date("fetched_at")).toPandas()
    e = e.sort_values(["fetched_at", "response_id", "pos"]).drop_duplicates(["day", "txid"])
    e = e[e.vsize != 0]
    e["rate"] = e.fee / e.vsize
    got = {r["day"]: r for r in bitcoin.btc_fee_rate_quantiles(spark, d).collect()}
    for day, g in e.groupby("day"):
        r = got[day]
        assert r["n"] == len(g)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(g.rate.values, q, r[col])


def test_distinct_txids(spark):
    d = data_dir("sf0.1")
    e = B.list_entries(bitcoin.lists_table(spark, d)).withColumn("day", F.to_date("fetched_at")).toPandas()
    got = {r["day"]: r for r in bitcoin.btc_distinct_txids_daily(spark, d).collect()}
    for day, g in e.groupby("day"):
        assert got[day]["listings"] == len(g)
        assert abs(got[day]["distinct_txids"] - g.txid.nunique()) <= 0.05 * g.txid.nunique()


def test_send_latency_quantiles(spark):
    d = data_dir("sf0.1")
    t = spark.read.parquet(f"{d}/op_timings.parquet").dropDuplicates().toPandas()
    t = t[t.metric.isin(["scrap_time_seconds", "send_time_seconds"]) & t.seconds.notna()]
    t["day"] = t.ts.dt.tz_localize(None).dt.date if t.ts.dt.tz is None else t.ts.dt.tz_convert("UTC").dt.date
    got = {(r["instance"], r["metric"], r["day"]): r for r in health.send_latency_quantiles(spark, d).collect()}
    assert len(got) == t.groupby(["instance", "metric", "day"]).ngroups
    for k, g in t.groupby(["instance", "metric", "day"]):
        r = got[k]
        assert r["n"] == len(g) and r["max"] == g.seconds.max()
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(g.seconds.values, q, r[col])
