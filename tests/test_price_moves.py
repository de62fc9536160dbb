"""Price-move alerts and the live chain come out the same however the tables land."""

import os

from chainlens.plans import history_sql, metrics, snapshots_sql
from chainlens.streaming import monitor, moves

from .compare import assert_same_rows, duck
from .conftest import data_dir
from .test_streaming import land_in_pieces


def landed(folder: str, pieces: int) -> tuple[str, str]:
    src, tables = data_dir("sf0.01"), os.path.join(folder, "tables")
    for name in ("spot_responses", "history_responses"):
        land_in_pieces(src, tables, name, pieces, pieces)
    return src, tables


def test_alerts_do_not_depend_on_batches(spark, scratch):
    src, tables = landed(scratch, 3)
    got = moves.price_move_alerts(spark, tables, folder=os.path.join(scratch, "job"), max_files=1).toPandas()
    assert_same_rows(got, duck(src).execute(history_sql.PRICE_MOVE_ALERTS_SQL).df(), ["coin", "poll_id"])


def test_live_chain_publishes_each_poll_once(spark, scratch):
    src, tables = landed(scratch, 3)
    job = os.path.join(scratch, "job")
    monitor.live_market_monitor(spark, tables, folder=job, max_files=1)
    got = monitor.live_market_monitor(spark, tables, folder=job, max_files=1).toPandas()  # restarted
    assert_same_rows(got, duck(src).execute(snapshots_sql.LIVE_MARKET_MONITOR_SQL).df(), ["poll_id", "metric"])
    recent = metrics.metric_select(spark, tables, ["total_usd", "btc_diff"], 10**8, path=f"{job}/metrics")
    assert {r.metric for r in recent.collect()} == {"total_usd", "btc_diff"}
