"""Streaming jobs equal their batch results across micro-batches and restarts."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from chainlens.plans import health, mempool, snapshots, topic
from chainlens.streaming import jobs
from chainlens.streaming import snapshots as live_snapshots

from .compare import assert_same_rows
from .conftest import data_dir


def land_in_pieces(src_dir, dst_dir, name, pieces, upto):
    """Copy a table as `pieces` files (rows in landed order), writing the first `upto` of them."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = -(-t.num_rows // pieces)
    for i in range(upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(t.slice(i * size, size), path)


def test_indicator_stream_survives_restart(spark, scratch):
    src = data_dir("sf0.01")
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    land_in_pieces(src, tables, "price_messages", 5, 2)
    jobs.stream_indicators(spark, tables, folder=out, max_files=1)
    land_in_pieces(src, tables, "price_messages", 5, 5)
    got = jobs.stream_indicators(spark, tables, folder=out, max_files=1)
    want = topic.stream_indicators_batch(spark, src)
    assert_same_rows(got.toPandas(), want.toPandas(), ["partition", "offset"])
    batches = spark.read.parquet(os.path.join(out, "metrics"))
    assert batches.count() == 5  # one total per micro-batch


def test_snapshot_stream_writes_each_poll_once(spark, scratch):
    src = data_dir("sf0.01")
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    land_in_pieces(src, tables, "spot_responses", 4, 2)
    os.symlink(os.path.join(src, "history_responses.parquet"), os.path.join(tables, "history_responses.parquet"))
    live_snapshots.stream_snapshots(spark, tables, folder=out, max_files=1)
    land_in_pieces(src, tables, "spot_responses", 4, 4)
    got = live_snapshots.stream_snapshots(spark, tables, folder=out, max_files=1).toPandas()
    want = snapshots.stream_snapshots_batch(spark, src).toPandas()
    assert got.poll_id.is_unique
    assert_same_rows(got, want, ["poll_id"])
    msgs = spark.read.parquet(os.path.join(out, "messages"))
    assert msgs.count() == len(want)


@pytest.mark.parametrize(
    "name,stream_fn,batch_fn,key",
    [
        ("mempool_frames", jobs.mempool_channel_counts, mempool.mempool_channel_counts_batch, ["hour", "key"]),
        ("mempool_frames", jobs.mempool_fee_windows, mempool.mempool_fee_windows_batch, ["window_start"]),
        ("scrape_samples", jobs.target_down_alerts, health.target_down_alerts_batch, ["job", "instance", "down_from"]),
    ],
)
def test_aggregating_streams_restart(spark, scratch, name, stream_fn, batch_fn, key):
    src = data_dir("sf0.1")
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    land_in_pieces(src, tables, name, 3, 1)
    stream_fn(spark, tables, folder=out)
    land_in_pieces(src, tables, name, 3, 3)
    got = stream_fn(spark, tables, folder=out).toPandas()
    want = batch_fn(spark, src).toPandas()
    assert_same_rows(got, want, key)


def test_replayed_batch_replaces_its_rows(spark, scratch):
    """Running the same micro-batch twice (as after a failure) leaves one copy of its rows."""
    src = data_dir("sf0.001")
    records = spark.read.parquet(os.path.join(src, "price_messages.parquet"))
    out = os.path.join(scratch, "ind")
    for _ in range(2):
        jobs._overwrite(topic.indicators_from_records(records), jobs._batch_path(out, 0))
    assert spark.read.parquet(out).count() == topic.indicators_from_records(records).count()


def test_feed_frames_stream_equals_batch(spark, scratch):
    src = data_dir("sf0.01")
    tables = os.path.join(scratch, "tables")
    land_in_pieces(src, tables, "mempool_frames", 3, 3)
    q = jobs.start_frame_job(jobs.landed_stream(spark, tables, "mempool_frames", 1),
                             os.path.join(scratch, "frames"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    got = spark.read.parquet(os.path.join(scratch, "frames")).drop("day").toPandas()
    want = mempool.mempool_feed_frames(spark, src).toPandas()
    assert_same_rows(got, want, ["frame_id", "key"])


def test_page_stream_splits_valid_and_error_rows(spark, scratch):
    src = data_dir("sf0.01")
    tables = os.path.join(scratch, "tables")
    land_in_pieces(src, tables, "eth_tx_pages", 3, 3)
    q = jobs.start_page_job(jobs.landed_stream(spark, tables, "eth_tx_pages", 1), os.path.join(scratch, "valid"),
                            os.path.join(scratch, "quarantine"), os.path.join(scratch, "ck"))
    q.awaitTermination()
    valid = spark.read.parquet(os.path.join(scratch, "valid")).drop("batch_id").toPandas()
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).drop("batch_id").toPandas()
    from chainlens.plans import ethereum

    want = ethereum.eth_page_transactions(spark, src).toPandas()
    assert len(valid) == want.error.isna().sum() and len(bad) == want.error.notna().sum()
    assert_same_rows(valid, want[want.error.isna()], ["page_id", "pos"])


def test_backfill_rerun_replaces_days(spark, scratch):
    from chainlens.plans import topic as T

    d = data_dir("sf0.001")
    out = os.path.join(scratch, "backfill")
    first = T.indicator_backfill(spark, d, output=out).toPandas()
    again = T.indicator_backfill(spark, d, output=out).toPandas()
    assert len(first) == len(again) == T.stream_indicators_batch(spark, d).count()
    assert not again.duplicated(["partition", "offset"]).any()


def test_health_and_latest_quote_streams_restart(spark, scratch):
    from chainlens.plans import health_sql, prices_sql

    from .compare import duck

    src = data_dir("sf0.01")
    tables = os.path.join(scratch, "tables")
    health_out, quotes_out = os.path.join(scratch, "health"), os.path.join(scratch, "quotes")
    for upto in (2, 4):
        for name in ("send_log", "op_timings", "spot_responses"):
            land_in_pieces(src, tables, name, 4, upto)
        health = jobs.stream_delivery_counts(spark, tables, folder=health_out)
        quotes = jobs.stream_latest_quotes(spark, tables, folder=quotes_out)
    assert_same_rows(health.toPandas(), duck(src).execute(health_sql.STREAM_DELIVERY_COUNTS_SQL).df(),
                     ["instance", "run_id", "metric"])
    assert_same_rows(quotes.toPandas(), duck(src).execute(prices_sql.STREAM_LATEST_QUOTES_SQL).df(), ["coin", "currency"])


def test_down_alerts_with_many_small_batches(spark, scratch):
    """Samples landed in many out-of-order pieces give the same stretches as one batch."""
    src = data_dir("sf0.1")
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    land_in_pieces(src, tables, "scrape_samples", 6, 6)
    got = jobs.target_down_alerts(spark, tables, folder=out, max_files=1).toPandas()
    want = health.target_down_alerts_batch(spark, src).toPandas()
    assert len(want) > 0
    assert_same_rows(got, want, ["job", "instance", "down_from"])


def test_state_partitions_leave_session_setting_alone(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.stream_latest_quotes(spark, data_dir("sf0.001"), folder=os.path.join(scratch, "q"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_late_up_sample_withdraws_an_alert(spark, scratch):
    """Made-up scrapes: two consecutive down samples are reported until a sample between them lands."""
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    scrapes = "job string, instance string, metric string, ts timestamp, value double"

    def land(rows, mode):
        made = spark.createDataFrame([("j", "h:1", "up", dt.datetime(2024, 3, 3, 0, m), v) for m, v in rows], scrapes)
        made.coalesce(1).write.mode(mode).parquet(os.path.join(tables, "scrape_samples.parquet"))

    land([(0, 1.0), (1, 0.0), (3, 0.0), (4, 1.0)], "error")
    assert jobs.target_down_alerts(spark, tables, folder=out).count() == 1
    land([(2, 1.0)], "append")
    assert jobs.target_down_alerts(spark, tables, folder=out).count() == 0
    assert health.target_down_alerts_batch(spark, tables).count() == 0


def test_running_snapshot_job_corrects_earlier_polls(spark, scratch):
    """History that lands after the job's first batch reaches the polls already sent, too."""
    src = data_dir("sf0.001")
    tables, out = os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    land_in_pieces(src, tables, "spot_responses", 2, 1)
    land_in_pieces(src, tables, "history_responses", 50, 1)
    query = live_snapshots.start_snapshot_job(
        jobs.landed_stream(spark, tables, "spot_responses"), jobs.landed_stream(spark, tables, "history_responses"),
        {"path": f"{out}/messages"}, out, f"{out}/checkpoint", trigger={"processingTime": "1 second"}, state_partitions=2,
    )
    try:
        query.processAllAvailable()
        first = live_snapshots.published(spark, out).filter("valid_to is null").toPandas()
        land_in_pieces(src, tables, "history_responses", 50, 50)
        land_in_pieces(src, tables, "spot_responses", 2, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    got = live_snapshots.published(spark, out).filter("valid_to is null").toPandas()
    want = snapshots.stream_snapshots_batch(spark, src).toPandas()
    assert 0 < len(first) < len(want) and first.bitcoin_usd_yesterday.notna().sum() < want.bitcoin_usd_yesterday.notna().sum()
    assert_same_rows(got[want.columns], want, ["poll_id"])
