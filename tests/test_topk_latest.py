"""Two-round top-k and latest-by picks equal their straightforward versions."""

import random

import pytest
from pyspark.sql import functions as F

from chainlens.operators.latest import latest_by
from chainlens.operators.topk import top_k


@pytest.mark.parametrize("k,splits", [(3, 4), (10, 16), (1, 2)])
def test_top_k_split_equals_plain(spark, k, splits):
    rnd = random.Random(k * 100 + splits)
    # one hot group holding most rows, ties in the score broken by name
    rows = [(rnd.choice(["hot"] * 6 + ["a", "b"]), f"n{i:04d}", rnd.randrange(20)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, name string, score int")
    order = [F.desc("score"), F.asc("name")]
    got = {(r["g"], r["rank"], r["name"]) for r in top_k(df, groups=["g"], order=order, k=k, split_on="name", splits=splits).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        want |= {(g, i + 1, r[1]) for i, r in enumerate(ranked)}
    assert got == want


def test_latest_by_picks_the_greatest_order(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["x", "y", "hot", "hot", "hot"]), rnd.randrange(50), i, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, t int, id int, v double")
    latest = {r["k"]: (r["t"], r["id"], r["v"]) for r in latest_by(df, ["k"], ["t", "id"]).collect()}
    earliest = {r["k"]: (r["t"], r["id"], r["v"]) for r in latest_by(df, ["k"], ["t", "id"], earliest=True).collect()}
    for k in {r[0] for r in rows}:
        mine = sorted((t, i, v) for kk, t, i, v in rows if kk == k)
        assert latest[k] == mine[-1] and earliest[k] == mine[0]
