"""As-of joins and grid sampling against brute-force versions on random rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from chainlens.operators.asof import asof_backward, asof_forward_within, sample_on_grid

T0 = dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)


def _ts(sec):
    return T0 + dt.timedelta(seconds=sec)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_forward_within_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    keys = ["a", "b", "hot"]
    left = [(i, rnd.choice(keys + ["hot"] * 3), rnd.randrange(0, 20_000)) for i in range(300)]
    right = [(j, rnd.choice(keys), rnd.randrange(0, 20_000), rnd.randrange(3)) for j in range(400)]
    tol = 700
    L = spark.createDataFrame(left, "id long, k string, t long")
    R = spark.createDataFrame(right, "rid long, k string, rt long, seq int")
    got = asof_forward_within(
        L, R, by=["k"], left_time=F.col("t"), right_time=F.col("rt"), tolerance=tol,
        right_order=["rt", "rid", "seq"], right_values=["rid"],
    )
    got = {r["id"]: r["rid"] for r in got.collect()}
    for i, k, t in left:
        cands = sorted((rt, rid, s) for rid, kk, rt, s in right if kk == k and t <= rt <= t + tol)
        assert got[i] == (cands[0][1] if cands else None)


@pytest.mark.parametrize("seed,lookback", [(4, None), (5, 900.0), (6, 60.0)])
def test_backward_matches_brute_force(spark, seed, lookback):
    rnd = random.Random(seed)
    keys = ["x", "y", "hot"]
    left = [(i, rnd.choice(keys + ["hot"] * 4), rnd.randrange(0, 40_000)) for i in range(300)]
    right = [(j, rnd.choice(keys), rnd.randrange(0, 40_000), float(j)) for j in range(300)]
    # Repeat some right times to exercise ties (greater order wins).
    right += [(1000 + j, k, t, float(1000 + j)) for j, (_, k, t, _) in enumerate(right[:30])]
    L = spark.createDataFrame([(i, k, _ts(t)) for i, k, t in left], "id long, k string, t timestamp")
    R = spark.createDataFrame([(j, k, _ts(t), v) for j, k, t, v in right], "rid long, k string, rt timestamp, v double")
    got = asof_backward(
        L, R, by=["k"], left_time="t", right_time="rt", right_order=["rid"], right_values=["v"],
        bucket_seconds=3600, lookback_seconds=lookback,
    )
    got = {r["id"]: r["v"] for r in got.collect()}
    assert len(got) == len(left)
    for i, k, t in left:
        cands = sorted((rt, rid, v) for rid, kk, rt, v in right if kk == k and rt <= t and (lookback is None or t - rt < lookback))
        assert got[i] == (cands[-1][2] if cands else None)


def test_grid_sampling_matches_brute_force(spark):
    rnd = random.Random(7)
    series = ["s1", "s2", "hot"]
    rows = [(rnd.choice(series + ["hot"] * 3), rnd.randrange(0, 7200), float(rnd.randrange(100))) for _ in range(500)]
    df = spark.createDataFrame([(s, _ts(t), v) for s, t, v in rows], "s string, ts timestamp, value double")
    start, end = _ts(600), _ts(6600)
    got = sample_on_grid(df, series=["s"], time_col="ts", value_col="value", start=start, end=end,
                         step_seconds=60, lookback_seconds=300)
    got = {(r["s"], r["ts"].replace(tzinfo=dt.timezone.utc) if r["ts"].tzinfo is None else r["ts"]): r["value"] for r in got.collect()}
    want = {}
    for s in series:
        for step in range(600, 6601, 60):
            c = sorted((t, v) for ss, t, v in rows if ss == s and t <= step and step - t < 300)
            if c:
                want[(s, _ts(step))] = c[-1][1]
    got = {(k[0], k[1].astimezone(dt.timezone.utc)): v for k, v in got.items()}
    assert got == want


def test_last_known_carries_each_column(spark):
    rnd = random.Random(9)
    right = []
    for j in range(300):
        t = rnd.randrange(0, 50_000)
        right.append((j, t, float(j) if rnd.random() < 0.5 else None, float(-j) if rnd.random() < 0.3 else None))
    left = [(i, rnd.randrange(0, 50_000)) for i in range(200)]
    L = spark.createDataFrame([(i, _ts(t)) for i, t in left], "id long, t timestamp")
    R = spark.createDataFrame([(j, _ts(t), a, b) for j, t, a, b in right], "rid long, rt timestamp, a double, b double")
    from chainlens.operators.asof import last_known

    got = {r["id"]: (r["a"], r["b"]) for r in last_known(
        L, R, by=[], left_time="t", right_time="rt", columns=["a", "b"], right_order=["rid"], bucket_seconds=3600
    ).collect()}
    for i, t in left:
        prior = sorted((rt, rid, a, b) for rid, rt, a, b in right if rt <= t)
        want_a = next((a for *_, a, _ in reversed(prior) if a is not None), None)
        want_b = next((b for *_, b in reversed(prior) if b is not None), None)
        assert got[i] == (want_a, want_b)
