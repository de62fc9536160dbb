"""Which price counts where history repeats a time, on made-up responses."""

import datetime as dt

from chainlens.plans.prices import distinct_points
from chainlens.plans.snapshots import build_snapshots
from chainlens.sources.prices import history_points

AT = dt.datetime(2024, 3, 3, 12)
MS = 1709380800000  # a day before
SPOT = "poll_id long, fetched_at timestamp, status_code int, body string"
HISTORY = "response_id long, coin string, currency string, fetched_at timestamp, status_code int, body string"


def test_the_lowest_response_and_its_first_point_count(spark):
    bodies = {2**40: f"[[{MS}, 1], [{MS}, 2]]", 9: f"[[{MS + 5}, 7], [{MS}, 10], [{MS}, 5]]", 70: f"[[{MS}, 3]]"}
    rows = [(i, "bitcoin", "usd", AT, 200, f'{{"prices": {b}}}') for i, b in bodies.items()]
    history = spark.createDataFrame(rows, HISTORY)
    assert {r.price for r in distinct_points(history_points(history)).collect()} == {10.0, 7.0}
    spot = spark.createDataFrame([(1, AT, 200, '{"bitcoin": {"usd": 12}}')], SPOT)
    assert build_snapshots(spot, history).first().bitcoin_usd_yesterday == 10.0
