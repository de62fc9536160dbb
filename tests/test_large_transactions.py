"""Large-transaction alerts equal a plain search over all sightings and prices, however the tables land."""

import os

import pytest

from chainlens.plans.onchain import chain_prices
from chainlens.streaming import large_transactions as L

from .conftest import data_dir

THRESHOLD = 100_000


def plain(spark, tables):
    """Every transaction's first sighting, valued by looking through all prices."""
    read = [spark.read.parquet(f"{tables}/{name}.parquet") for name in L.SOURCES]
    sightings = {}
    for chain, rows in (("bitcoin", L.listed_sightings(read[0])), ("bitcoin", L.feed_sightings(read[1])), ("ethereum", L.page_sightings(read[2]))):
        for r in rows.collect():
            if r.txid is not None and r.amount is not None:
                sightings.setdefault((chain, r.txid), []).append((r.seen_at, -r.amount))
    polls = sorted((r.chain, r.polled_at, r.poll_id, r.price) for r in chain_prices(read[3]).distinct().collect())
    found = {}
    for (chain, txid), seen in sightings.items():
        at, less = min(seen)
        known = [price for c, polled, _, price in polls if c == chain and polled <= at]
        if known and -less * known[-1] >= THRESHOLD:
            found[chain, txid] = (at, -less, known[-1], -less * known[-1])
    return found


def alerts(df):
    return {(r.chain, r.txid): (r.seen_at, r.amount, r.price, r.value_usd) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_alerts_equal_a_plain_search(spark, tables):
    d = data_dir(tables)
    expected = plain(spark, d)
    assert alerts(L.large_transaction_alerts(spark, d, threshold=THRESHOLD)) == expected and expected


def test_late_prices_and_sightings_correct_the_alerts(spark, scratch):
    d, landed, job = data_dir("sf0.001"), os.path.join(scratch, "tables"), os.path.join(scratch, "job")
    times = {"btc_recent_responses": "fetched_at", "mempool_frames": "received_at", "eth_tx_pages": "fetched_at", "spot_responses": "fetched_at"}
    # First the later half of the sightings with every third price, then everything else.
    for late in (False, True):
        for name, time in times.items():
            rows = spark.read.parquet(f"{d}/{name}.parquet")
            if name == "spot_responses":
                part = rows.filter(f"(poll_id % 3 = 0) = {not late}")
            else:
                middle = rows.selectExpr(f"percentile_approx({time}, 0.5)").first()[0]
                part = rows.filter((rows[time] < middle) if late else (rows[time] >= middle))
            part.write.mode("append").parquet(f"{landed}/{name}.parquet")
        last = alerts(L.large_transaction_alerts(spark, landed, folder=job, threshold=THRESHOLD))
    assert last == plain(spark, d)


def test_a_price_reaches_to_the_next_day_with_prices():
    assert L.days_to_value([1, 2, 4, 6, 9], [], [2, 6, 8], [2]) == ({2, 4, 6}, {2, 6})
    assert L.days_to_value([1, 2, 4, 9], [1], [3], [3]) == ({1, 4, 9}, {3})
