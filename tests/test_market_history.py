"""The merged price history does not depend on how responses are loaded."""

import datetime as dt
import json
import os

from chainlens.plans.market_history import merge_responses, read_history

RESPONSES = "response_id bigint, coin string, currency string, status_code int, body string"
HOUR = 3_600_000


def history(spark, folder, *loads):
    for i, rows in enumerate(loads):
        merge_responses(spark.createDataFrame(rows, RESPONSES), folder, f"load-{i}")
    return sorted(map(tuple, read_history(spark, folder).collect()), key=str)


def test_loads_in_any_order_in_parts_or_twice_give_the_same_history(spark, scratch):
    def response(i, status=200, **arrays):
        return (i, "bitcoin", "usd", status, json.dumps(arrays))

    a = response(1, prices=[[0, 1], [0, 2], [HOUR, "3"]], market_caps=[[30 * HOUR, 7.5]])
    b = response(2, prices=[[0, 9], [HOUR, 4]], total_volumes=[[0, 5], [1.5, 6]])
    odd = [(3, "bitcoin", "usd", 200, None), (4, "bitcoin", "usd", 200, "[1] x"), response(5, 500, prices=[[0, 8]]), response(6)]
    whole = history(spark, os.path.join(scratch, "whole"), [a, b, *odd])
    assert whole == history(spark, os.path.join(scratch, "parts"), [b], odd, [a, a], [b])
    first = [r for r in whole if r[2].timestamp() == 0]
    assert first == [("bitcoin", "usd", first[0][2], 1.0, None, 5.0, 2, dt.date(1970, 1, 1))]
    assert len(whole) == 3
