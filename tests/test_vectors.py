"""Worked single-case vectors for the gauges, transactions, pages, frames,
send outcomes and grid sampling."""

import datetime as dt
import json

from pyspark.sql import functions as F

from chainlens.operators.asof import sample_on_grid
from chainlens.plans.health import delivery_counts
from chainlens.plans.topic import latest_gauges
from chainlens.sources.bitcoin import decode_details
from chainlens.sources.ethereum import eth_transactions
from chainlens.sources.html import find_elements
from chainlens.sources.mempool import frame_keys, parse_frames

T0 = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def test_gauges_reset_missing_fields(spark):
    rows = [(0, 0, T0, 1.0, None, None, 2.0, None, None), (0, 1, T0 + dt.timedelta(seconds=1), 3.0, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, btc_diff float, "
                                     "btc_performance double, btc_growth double, eth_diff float, eth_performance double, "
                                     "eth_growth double")
    got = {r["metric"]: r["value"] for r in latest_gauges(df).collect()}
    assert got == {"btc_diff": 3.0, "btc_performance": 0.0, "btc_growth": 0.0,
                   "eth_diff": 0.0, "eth_performance": 0.0, "eth_growth": 0.0}


def test_empty_input_list_is_valid(spark):
    # Made-up transaction detail with no inputs.
    tx = {"txid": "t", "version": 1, "locktime": 0, "size": 1, "weight": 4, "fee": 0, "vin": [], "vout": [],
          "status": {"confirmed": False}, "extra": {"anything": [1, 2]}}
    df = spark.createDataFrame([(1, "t", "2024-03-02 00:00:00", 200, json.dumps(tx))],
                               "response_id long, txid string, fetched_at string, status_code int, body string")
    r = decode_details(df).first()
    assert r["reason"] is None and r["tx"]["vin"] == [] and r["tx"]["status"]["block_height"] is None


# A made-up explorer page with one transaction row.
PAGE = """<table>
<tr><th>header</th></tr>
<tr>
  <td></td>
  <td><a class="hash myFnExpandBox_searchVal">0xaaa</a></td>
  <td>Transfer</td><td>19000000</td><td>5 secs ago</td><td></td><td></td>
  <td><a> Example Pool </a><a title="Copy Address" data-clipboard-text="0x111"></a></td>
  <td></td>
  <td><a>0x22...22</a><a title="Copy Address" data-clipboard-text="0x222"></a></td>
  <td><span>0.5 ETH</span><span>$1,234.56</span></td>
  <td>0.00042</td>
</tr>
</table>"""


def test_explorer_row_vector(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<table><tr><th>only a header</th></tr></table>")], "page_id long, html string")
    rows = eth_transactions(pages).collect()
    assert len(rows) == 1
    r = rows[0]
    got = (r["txid"], r["method"], r["blockno"], r["amount"], r["value"], r["fee"], r["age"],
           r["from_id"], r["from_name"], r["to_id"], r["to_name"], r["error"])
    assert got == ("0xaaa", "Transfer", 19000000, 0.5, 1234.56, 0.00042, "5 secs ago", "0x111", "Example Pool", "0x222", None, None)


def test_empty_labels(spark):
    page = PAGE.replace("<a> Example Pool </a>", "<a> </a>").replace("<a>0x22...22</a>", "<a> </a>")
    r = eth_transactions(spark.createDataFrame([(1, page)], "page_id long, html string")).first()
    assert r["from_name"] is None and r["to_name"] == ""


def test_find_all_attribute_rules(spark):
    html = "<div class='a b'><div class='b'><span class='b'>x</span></div></div><div class='c'></div>"
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    assert find_elements(pages, "div", "class", "b").count() == 2  # token match, nested matches both
    assert find_elements(pages, "div", "class", "").count() == 3  # an empty value turns the filter off
    assert find_elements(pages, "div", "class", "a b").count() == 1


def test_frame_cases(spark):
    # Made-up feed frames: several keys, an unknown key, non-objects and malformed text.
    bodies = ['{"fees": {"fastestFee": 5}, "da": {"x": 1}}', '{"surpriseKey": [1]}', "[1, 2]", "42", '"text"',
              "null", '{"fees": {"fast', '{"block": {"height": 1}}']
    frames = spark.createDataFrame([(i, 1, T0, b) for i, b in enumerate(bodies)] + [(0, 1, T0, bodies[0])],
                                   "frame_id long, connection_id long, received_at timestamp, body string")
    parsed = parse_frames(frames)
    assert parsed.filter("rejected").count() == 5
    keys = sorted((r["frame_id"], r["key"]) for r in frame_keys(parsed).collect())
    assert keys == [(0, "da"), (0, "fees"), (1, "surpriseKey"), (7, "block")]
    assert [r["key"] for r in frame_keys(parsed, ["fees"]).collect()] == ["fees"]


def test_send_outcomes(spark):
    rows = [("p", 1, T0, i, o) for i, o in enumerate(["ok", "ok", "async_error", "sync_error"])]
    df = spark.createDataFrame(rows, "instance string, run_id long, ts timestamp, seq long, outcome string")
    r = delivery_counts(df).first()
    assert (r["messages_sent_total"], r["errors_sending_total"]) == (2, 1)


def test_grid_lookback_vector(spark):
    df = spark.createDataFrame([("s", T0 + dt.timedelta(seconds=30), 1.0), ("s", T0 + dt.timedelta(minutes=2), 2.0)],
                               "s string, ts timestamp, value double")
    got = sample_on_grid(df, series=["s"], time_col="ts", value_col="value", start=T0, end=T0 + dt.timedelta(minutes=7),
                         step_seconds=60, lookback_seconds=300)
    got = {int((r["ts"].replace(tzinfo=dt.timezone.utc) - T0).total_seconds() // 60) if r["ts"].tzinfo is None
           else int((r["ts"] - T0).total_seconds() // 60): r["value"] for r in got.collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 2.0, 4: 2.0, 5: 2.0, 6: 2.0}
