"""Metric store, indicator round trip, quarantine and the learned views."""

import datetime as dt
import glob
import math
import os

import numpy as np
from pyspark.sql import functions as F

from chainlens.plans import bitcoin, metrics, topic
from chainlens.streaming import jobs

from .conftest import data_dir


def test_metric_store_is_day_partitioned_and_rerunnable(spark, scratch):
    d = data_dir("sf0.001")
    path = os.path.join(scratch, "store")
    first = metrics.metric_store(spark, d, path=path).count()
    again = metrics.metric_store(spark, d, path=path).count()
    assert first == again > 0
    assert glob.glob(os.path.join(path, "day=*"))
    jobs_seen = {r["job"] for r in spark.read.parquet(path).select("job").distinct().collect()}
    assert {"crypto_producer", "crypto_consumer", "spark_consumer"} <= jobs_seen


def test_counters_never_decrease(spark):
    d = data_dir("sf0.01")
    sends = spark.read.parquet(f"{d}/send_log.parquet")
    c = metrics.producer_counters(sends).toPandas()
    runs = sends.dropDuplicates(["run_id", "seq"]).select("instance", "run_id", "ts", "seq").toPandas()
    c = c.merge(runs.drop_duplicates(["instance", "ts"]), on=["instance", "ts"])
    for _, g in c.sort_values(["ts", "seq"]).groupby(["instance", "run_id", "metric"]):
        assert (g.value.diff().dropna() >= 0).all()


def test_select_series_bounds(spark):
    end = dt.datetime(2024, 3, 3, tzinfo=dt.timezone.utc)
    rows = [("j", "i", "m", end - dt.timedelta(minutes=k), float(k)) for k in range(0, 60, 5)]
    df = spark.createDataFrame(rows, "job string, instance string, metric string, ts timestamp, value double")
    got = metrics.select_series(df, ["m"], end, 1800, job="j").collect()
    assert sorted(r["value"] for r in got) == [0.0, 5.0, 10.0, 15.0, 20.0, 25.0]


def test_indicator_messages_round_trip(spark):
    d = data_dir("sf0.01")
    back = jobs.indicator_topic_scan(spark, d).toPandas().sort_values(["partition", "offset"]).reset_index(drop=True)
    direct = topic.stream_indicators_batch(spark, d).toPandas().sort_values(["partition", "offset"]).reset_index(drop=True)
    assert len(back) == len(direct)
    for c in ("btc_diff", "btc_performance", "btc_growth", "eth_diff", "eth_performance", "eth_growth"):
        assert np.allclose(back[c].astype(float), direct[c].astype(float), rtol=1e-6, equal_nan=True)


def test_validation_partitions_every_response(spark):
    d = data_dir("odd")
    rejected = bitcoin.btc_tx_validation(spark, d).groupBy("source").count().collect()
    rejected = {r["source"]: r["count"] for r in rejected}
    valid_details = bitcoin.details_table(spark, d).filter("reason is null").count()
    total_details = spark.read.parquet(f"{d}/btc_tx_responses.parquet").count()
    assert valid_details + rejected.get("btc_tx_responses", 0) == total_details
