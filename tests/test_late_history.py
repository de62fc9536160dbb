"""Price history that lands after the polls it serves corrects them, in whatever pieces it comes."""

import datetime as dt
import os

from pyspark.sql import functions as F

from chainlens.plans import snapshots_sql
from chainlens.plans.snapshots import poll_indicator_rows, snapshot_records
from chainlens.sources.topics import at_own_time, header
from chainlens.streaming import monitor, snapshots

from .compare import assert_same_rows, duck
from .conftest import data_dir
from .test_streaming import land_in_pieces


def test_versions_do_not_depend_on_landing(spark, scratch):
    src, tables, out = data_dir("sf0.001"), os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    for polls, points in ((1, 1), (3, 1), (3, 4)):
        land_in_pieces(src, tables, "spot_responses", 3, polls)
        land_in_pieces(src, tables, "history_responses", 4, points)
        got = snapshots.snapshot_revisions(spark, tables, folder=out)
    want = duck(src).execute(snapshots_sql.SNAPSHOT_REVISIONS_SQL).df()
    assert_same_rows(got.toPandas(), want, ["poll_id", "version"])
    sent = spark.read.parquet(f"{out}/messages").withColumn("revision", header("revision"))
    last = sent.groupBy("key").agg(F.max_by("value", "revision").alias("value"), F.max("timestamp").alias("timestamp"))
    current = snapshot_records(snapshots.published(spark, out).filter("valid_to is null"))
    assert last.exceptAll(current.select("key", "value", "timestamp")).count() == 0 and last.count() == want.poll_id.nunique()


def test_live_gauges_follow_late_history(spark, scratch):
    src, tables, out = data_dir("sf0.001"), os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    land_in_pieces(src, tables, "spot_responses", 1, 1)
    land_in_pieces(src, tables, "history_responses", 20, 1)
    few = monitor.live_market_monitor(spark, tables, folder=out).count()
    land_in_pieces(src, tables, "history_responses", 20, 20)
    got = monitor.live_market_monitor(spark, tables, folder=out).toPandas()
    assert few < len(got)
    assert_same_rows(got, duck(src).execute(snapshots_sql.LIVE_MARKET_MONITOR_SQL).df(), ["poll_id", "metric"])


def test_a_record_keeps_its_time_on_a_broker(spark):
    """A broker stamps records with the time of sending; the poll's own time comes back from the headers."""
    polled, sent = dt.datetime(2024, 3, 3, 12, 0, 0, 123456), dt.datetime(2024, 3, 3, 12, 5)
    columns = "poll_id long, fetched_at timestamp, bitcoin_usd double, bitcoin_usd_yesterday double, ethereum_usd double, ethereum_usd_yesterday double"
    made = snapshot_records(spark.createDataFrame([(4, polled, 2.0, 1.0, None, None)], columns)).select("key", "value", "headers")
    received = made.withColumn("timestamp", F.lit(sent))
    row = poll_indicator_rows(at_own_time(received)).first()
    assert (row.poll_id, row.fetched_at, row.btc_diff) == (4, polled, 1.0)
    foreign = at_own_time(received.withColumn("headers", F.lit(None).cast(made.schema["headers"].dataType))).first()
    assert foreign.timestamp == sent
