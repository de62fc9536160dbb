"""Gauges and producer health publish to one metric store, across restarts."""

import os

from pyspark.sql import functions as F

from chainlens.plans import topic
from chainlens.plans.metrics import metric_select
from chainlens.session import load_table
from chainlens.streaming import jobs

from .conftest import data_dir


def test_two_jobs_share_a_store_and_go_on_after_a_restart(spark, scratch):
    d, landed, store = data_dir("sf0.001"), os.path.join(scratch, "tables"), os.path.join(scratch, "store")
    indicators = topic.stream_indicators_batch(spark, d)
    for part in (0, 1):
        for name, split in (("send_log", "seq"), ("op_timings", "unix_seconds(ts)")):
            load_table(spark, d, name).filter(f"{split} % 2 = {part}").write.mode("append").parquet(f"{landed}/{name}.parquet")
        indicators.filter(f"offset % 2 = {part}").write.mode("append").parquet(f"{landed}/indicators")
        messages = jobs.folder_stream(spark, f"{landed}/indicators", indicators.schema)
        sends, timings = (jobs.landed_stream(spark, landed, name) for name in ("send_log", "op_timings"))
        jobs.start_gauge_job(messages, store, f"{scratch}/gauges", state_partitions=2).awaitTermination()
        jobs.start_health_job(sends, timings, store, f"{scratch}/health", state_partitions=2).awaitTermination()
    gauges = {r.metric: r.value for r in jobs.read_gauges(spark, store).collect()}
    assert gauges == {r.metric: r.value for r in topic.latest_gauges_table(spark, d).collect()}
    current = jobs.current_values(spark, store, "crypto_producer", ["instance", "run_id", "metric"])
    sent = {(r.instance, r.run_id): r.value for r in current.filter("metric = 'messages_sent_total'").collect()}
    sends = load_table(spark, d, "send_log").dropDuplicates(["run_id", "seq"])
    counted = sends.groupBy("instance", "run_id").agg(F.count_if(F.col("outcome") == "ok").alias("n"))
    assert sent == {(r.instance, r.run_id): r.n for r in counted.collect()}
    recent = metric_select(spark, d, ["btc_diff", "messages_sent_total"], 10**9, path=store)
    assert {r.job for r in recent.collect()} == {"crypto_consumer", "crypto_producer"}


def test_gauges_are_zero_before_any_message(spark, scratch):
    assert [r.value for r in jobs.read_gauges(spark, os.path.join(scratch, "none")).collect()] == [0.0] * 6
