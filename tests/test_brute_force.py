"""Queries without reference SQL, checked against straightforward pandas versions
computed from the same parsed rows."""

import numpy as np
import pandas as pd
import pytest

from chainlens.plans import bitcoin, ethereum
from chainlens.sources import ethereum as E

from .conftest import data_dir


@pytest.fixture(scope="module")
def eth(spark):
    d = data_dir("sf0.01")
    pages = spark.read.parquet(f"{d}/eth_tx_pages.parquet")
    rows = E.eth_transactions(pages).toPandas()
    fetched = pages.select("page_id", "fetched_at").toPandas()
    valid = rows[rows.error.isna()].merge(fetched, on="page_id")
    valid["blockno"] = valid.blockno.astype("int64")
    valid["fetched_at"] = pd.to_datetime(valid.fetched_at, utc=True)
    uniq = valid.sort_values(["page_id", "pos"]).drop_duplicates("txid")
    return d, valid, uniq


def _close(a, b, key):
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)[list(a.columns)]
    assert len(a) == len(b)
    for c in a.columns:
        if a[c].dtype.kind == "f":
            assert np.allclose(a[c], b[c].astype(float), equal_nan=True), c
        else:
            assert (a[c].astype(str).values == b[c].astype(str).values).all(), c


def test_address_activity(spark, eth):
    d, _, u = eth
    got = ethereum.eth_address_activity(spark, d).toPandas()
    s = u.assign(address=u.from_id.str.lower()).groupby("address").agg(n_sent=("txid", "size"), eth_sent=("amount", "sum"), fees_paid=("fee", "sum"))
    r = u.assign(address=u.to_id.str.lower()).groupby("address").agg(n_received=("txid", "size"), eth_received=("amount", "sum"))
    want = s.join(r, how="outer").reset_index()
    want = want.fillna({"n_sent": 0, "n_received": 0, "eth_sent": 0.0, "eth_received": 0.0, "fees_paid": 0.0})
    want[["n_sent", "n_received"]] = want[["n_sent", "n_received"]].astype("int64")
    _close(got, want[list(got.columns)], ["address"])


def test_block_activity_and_method_mix(spark, eth):
    d, valid, u = eth
    got = ethereum.eth_block_activity(spark, d).toPandas()
    want = u.groupby("blockno").agg(n_tx=("txid", "size"), total_amount=("amount", "sum"), total_fee=("fee", "sum")).reset_index()
    want = want.merge(valid.groupby("blockno").fetched_at.min().rename("first_seen").reset_index(), on="blockno")
    got["first_seen"] = pd.to_datetime(got.first_seen, utc=True)
    _close(got, want[list(got.columns)], ["blockno"])
    mix = ethereum.eth_method_mix(spark, d).toPandas()
    want = u.assign(day=u.fetched_at.dt.date, method=u.method.str.strip()).groupby(["day", "method"]).size().rename("n_tx").reset_index()
    _close(mix, want, ["day", "method"])


def test_top_recipients(spark, eth):
    d, _, u = eth
    got = ethereum.eth_top_recipients(spark, d).toPandas()
    x = u.assign(day=u.fetched_at.dt.date, address=u.to_id.str.lower())
    per = x.groupby(["day", "address"]).agg(n_tx=("txid", "nunique"), eth_received=("amount", "sum")).reset_index()
    per = per.sort_values(["day", "n_tx", "address"], ascending=[True, False, True])
    per["rank"] = per.groupby("day").cumcount() + 1
    want = per[per["rank"] <= 10]
    _close(got, want[list(got.columns)], ["day", "rank"])


def test_label_directory(spark, eth):
    d, valid, _ = eth
    got = ethereum.eth_label_directory(spark, d).toPandas()
    pairs = pd.concat([
        valid[["from_id", "from_name", "fetched_at"]].set_axis(["address", "name", "fetched_at"], axis=1),
        valid[["to_id", "to_name", "fetched_at"]].set_axis(["address", "name", "fetched_at"], axis=1),
    ])
    pairs = pairs[pairs.name.notna() & (pairs.name != "")]
    pairs["address"] = pairs.address.str.lower()
    rows = []
    for addr, g in pairs.groupby("address"):
        stats = g.groupby("name").agg(n=("name", "size"), last=("fetched_at", "max")).reset_index()
        stats["key"] = [n.encode() for n in stats.name]
        best = stats.sort_values(["n", "last", "key"], ascending=[False, False, True]).iloc[0]
        rows.append((addr, best["name"], len(stats), len(g)))
    want = pd.DataFrame(rows, columns=["address", "label", "n_names", "n_seen"])
    _close(got, want, ["address"])


def test_implied_price(spark, eth):
    d, valid, _ = eth
    got = ethereum.eth_implied_price(spark, d).toPandas()
    v = valid[(valid.amount > 0) & valid.value.notna()].sort_values(["page_id", "pos"]).drop_duplicates("txid")
    v = v.assign(hour=v.fetched_at.dt.floor("h"), p=v.value / v.amount)
    want = v.groupby("hour").agg(n=("p", "size"), implied_price=("p", "median")).reset_index()
    assert len(got) == len(want)
    got = got.sort_values("hour").reset_index(drop=True)
    assert np.allclose(got.implied_price, want.sort_values("hour").implied_price)


def test_address_clusters_partition_inputs(spark):
    d = data_dir("sf0.01")
    got = bitcoin.btc_address_clusters(spark, d).toPandas()
    ins = bitcoin.btc_tx_inputs(spark, d).toPandas()
    ins = ins[ins.address.notna()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in ins.groupby("txid"):
        a = sorted(g.address.unique())
        for x in a:
            find(x)
            ra, rb = find(a[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {x: find(x) for x in parent}
    sizes = pd.Series(list(comp.values())).value_counts()
    want = pd.DataFrame({"address": list(comp), "cluster_id": [comp[x] for x in comp]})
    want["cluster_size"] = want.cluster_id.map(sizes).astype("int64")
    _close(got, want, ["address"])
