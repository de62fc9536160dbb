"""Levels of the metric store: updates equal a new build, and charts read the level that fits."""

import datetime as dt
import os

from chainlens.plans import rollups

START = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
VALUES = "job string, instance string, metric string, ts timestamp, value double"


def values(spark, rows):
    """Values at hours after the start, with their day."""
    made = [("j", "i", metric, START + dt.timedelta(hours=h), v) for metric, h, v in rows]
    return spark.createDataFrame(made, VALUES).selectExpr("*", "to_date(ts) as day")


def rows_of(levels):
    """Rows as text, in which NaN equals NaN."""
    return sorted(str(tuple(r)) for r in levels.select(*rollups.LEVEL_COLUMNS).collect())


def test_late_values_change_the_rise_of_the_day_that_follows(spark, scratch):
    first = values(spark, [("sent_total", 0, 5.0), ("sent_total", 49, 9.0), ("sent_total", 100, 2.0), ("price", 0, 1.0), ("price", 49, None)])
    late = values(spark, [("sent_total", 20, 7.0), ("sent_total", 0.2, 6.0), ("price", 73, float("nan"))])
    both = first.union(late)
    renewed, whole = os.path.join(scratch, "renewed"), os.path.join(scratch, "whole")
    rollups.update_rollups(first, renewed)
    rollups.update_rollups(both, renewed, new=late)
    rollups.update_rollups(both, whole)
    assert rows_of(rollups.read_rollups(spark, renewed)) == rows_of(rollups.read_rollups(spark, whole))
    rises = {r.ts: r.increase for r in rollups.read_rollups(spark, renewed, "day").filter("metric = 'sent_total'").collect()}
    assert [rises[t] for t in sorted(rises)] == [6.0, 1.0, 2.0, 2.0]


def test_an_update_without_values_changes_nothing(spark, scratch):
    store, path = values(spark, [("price", 0, 1.0)]), os.path.join(scratch, "levels")
    rollups.update_rollups(store, path)
    before = rows_of(rollups.read_rollups(spark, path))
    rollups.update_rollups(store, path, new=store.limit(0))
    assert rows_of(rollups.read_rollups(spark, path)) == before and len(before) == 3


def test_a_long_range_reads_one_coarse_level(spark, scratch):
    store, path = values(spark, [("price", h, float(h)) for h in range(0, 24 * 40, 6)]), os.path.join(scratch, "levels")
    rollups.update_rollups(store, path)
    levels, end = rollups.read_rollups(spark, path), START + dt.timedelta(days=40)
    month = rollups.chart_series(levels, ["price"], end, 30 * 86_400, points=100)
    assert {r.level for r in month.collect()} == {"day"} and month.count() == 30
    day = rollups.chart_series(levels, ["price"], end, 86_400, points=100)
    assert {r.level for r in day.collect()} == {"hour"}
    last = {r.ts.timestamp(): r.last_value for r in day.collect()}
    plain = {r.ts.timestamp(): r.value for r in store.filter(store.ts > end - dt.timedelta(days=1)).collect()}
    assert last == plain
