"""Every reader of JSON bodies takes exactly one JSON value; the malformed ones here are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainlens.functions import json as J
from chainlens.plans import bitcoin, collectors, history
from chainlens.sources import bitcoin as B
from chainlens.sources import mempool, prices

WHOLE = ['{"a": 1}', ' [1, 2]\n', "3", '"x"', "null", '{"": 1}', '{"end": {}}']
BROKEN = ["", " ", "{", '{"a": 1} x', '{"a": 1}{}', '{"a": 1}, "b": 2', '{"a": 1}, "": 2', "[1] ]", "1}", "1 2", '{"a": 1}}{', "{'a': 1}", None]
AT = dt.datetime(2024, 3, 3)


def test_one_value_and_nothing_else(spark):
    rows = spark.createDataFrame([(t,) for t in WHOLE + BROKEN], "body string")
    got = rows.select("body", J.is_document("body").alias("whole"), F.to_json(J.parse("body")).alias("value")).collect()
    assert [r.whole for r in got] == [True] * len(WHOLE) + [False] * len(BROKEN)
    assert got[0].value == '{"a":1}' and got[5].value == '{"":1}' and got[4].value == "null" and got[-2].value is None


def test_a_body_is_parsed_once(spark):
    plan = spark.range(1).select(J.parse(F.col("id").cast("string")).alias("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") == 1, plan


DETAIL = (
    '{"txid": "t", "version": 1, "locktime": 0, "size": 1, "weight": 4, "fee": 1, "vin": [], "vout": [], '
    '"status": {"confirmed": true, "block_height": 1, "block_hash": "b", "block_time": 1}}'
)
READERS = {
    "spot": ('{"bitcoin": {"usd": 1.5}}', lambda r: prices.spot_quotes(r)),
    "points": ('{"prices": [[1709424000000, 2.5]]}', lambda r: prices.history_points(r)),
    "outcomes": ('{"prices": [[1709424000000, 2.5]]}', lambda r: prices.classify_history(r).filter("outcome = 'ok'")),
    "caps": ('{"market_caps": [[1709424000000, 2.5]]}', lambda r: history.daily_caps(r)),
    "lists": ('[{"txid": "t", "fee": 1, "vsize": 1, "value": 1}]', lambda r: B.list_entries(B.decode_lists(r))),
    "details": (DETAIL, lambda r: bitcoin.latest_details(B.validate_details(r))),
    "frames": ('{"fees": 1}', lambda r: mempool.frame_keys(mempool.parse_frames(r))),
    "bitcoin price": ('{"bitcoin": {"usd": 1.5}}', lambda r: bitcoin.spot_bitcoin_usd(r)),
}


@pytest.mark.parametrize("name", READERS)
def test_readers_agree_with_the_rejects(spark, name):
    body, read = READERS[name]
    bodies = [body, f" {body}\n", f"{body} x", f"{body}{body}", f'{body}, "b": 1', body[:-1]]
    rows = [(i, i, i, AT, AT, 200, b, "bitcoin", "usd", "bitcoin", "usd") for i, b in enumerate(bodies)]
    columns = (
        "poll_id long, response_id long, frame_id long, fetched_at timestamp, received_at timestamp, status_code int, body string, "
        "coin string, currency string, requested_ids string, requested_currencies string"
    )
    landed = spark.createDataFrame(rows, columns)
    each = {i: read(landed.filter(F.col("poll_id") == i)).count() for i in range(len(bodies))}
    assert each == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0, 5: 0}
    source = "btc_recent_responses" if name == "lists" else "spot_responses"
    assert {r.id for r in collectors.rejected(landed, source).collect()} == {2, 3, 4, 5}
