"""Bucketed ordered scans equal the plain window results, whatever the bucket width."""

import random

import pytest
from pyspark.sql import functions as F

from chainlens.operators.sequence import previous_value, prior_running_max, running_total


@pytest.fixture
def rows():
    rnd = random.Random(11)
    return [(rnd.choice(["a", "hot", "hot", "hot"]), i, rnd.randrange(1000)) for i in range(400)]


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_previous_value(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = previous_value(df, keys=["k"], order=["o"], bucket=F.floor(F.col("o") / width), value="v", out="p")
    got = {r["o"]: r["p"] for r in got.collect()}
    last = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        assert got[o] == last.get(k)
        last[k] = v


@pytest.mark.parametrize("width", [1, 13, 1000])
def test_prior_running_max_and_total(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    b = F.floor(F.col("o") / width)
    mx = {r["o"]: r["m"] for r in prior_running_max(df, keys=["k"], order="o", bucket=b, value="v", out="m").collect()}
    tot = {r["o"]: r["t"] for r in running_total(df, keys=["k"], order=["o"], bucket=b, value="v", out="t").collect()}
    seen = {}
    for k, o, v in sorted(rows, key=lambda r: r[1]):
        prior = seen.get(k, [])
        assert mx[o] == (max(prior) if prior else None)
        assert tot[o] == sum(prior) + v
        seen.setdefault(k, []).append(v)
