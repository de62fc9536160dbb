"""Mined negatives against brute force, on small invented vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import hard_negatives

SCHEMA = "vec_id long, label string, embedding array<double>, score string, rank int"


def vectors(size: float, number: int = 300) -> list[tuple]:
    rng = np.random.default_rng(4)
    middle = rng.normal(size=(6, 8))
    rows = [(i * 5, "abcdef"[i % 6], (middle[i % 6] + rng.normal(size=8)) * size) for i in range(number)]
    rows += [(5000 + i, "abc"[i % 3], rows[i][2]) for i in range(40)]  # equal vectors, some under another label
    made = [(i, label, v.tolist(), "x", 1) for i, label, v in rows]
    odd = [[math.nan] * 8, [math.inf] + [0.0] * 7, [None] * 8, None, [], [0.0] * 8, [1.0 * size]]
    return made + [(6000 + i, "a", v, "x", 1) for i, v in enumerate(odd)] + [(6010, None, made[0][2], "x", 1)]


def by_brute_force(rows: list[tuple], share: tuple[int, int]) -> set[tuple]:
    known = {
        i: (label, [math.floor(256 * x) for x in v] + [0] * (8 - len(v)))
        for i, label, v, *_ in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    found = set()
    for anchor, (label, vector) in known.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (_, v) in known.items() if i != anchor)
        scores = [s for s in scores if -(2**63) < s[0] <= 2**63]  # others fit no long
        for p, positive in [s for s in scores if known[s[1]][0] == label][:5]:
            hard = [s for s in scores if known[s[1]][0] != label and share[0] * -p <= 100 * -s[0] <= share[1] * -p]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(hard[:10], 1)}
    return found


@pytest.mark.parametrize(("size", "block", "share"), [(0.1, 16_384, (30, 90)), (1.0, 50, (30, 90)), (3e6, 100, (85, 95)), (1e7, 7, (0, 100))])
def test_negatives_equal_brute_force(spark, monkeypatch, size, block, share):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = vectors(size, 300 if block > 7 else 60)
    got = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, share=share).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == by_brute_force(rows, share)


def test_lists_are_left_once_nothing_better_can_follow():
    matrix = np.random.default_rng(1).normal(size=(4000, 3)).round(2).astype("f8")
    block = hard_negatives.Block([*range(4000)], [0] * 4000, matrix)
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            reads.append(np.size(at))
            return super().__getitem__(at)

    block.matrix = matrix.view(Watched)
    [(ids, scores)] = block.best(np.array([1.0, -2.0, 1.0]), np.ones(4000, bool), [(-math.inf, math.inf)], 5)
    expected = matrix @ [1.0, -2.0, 1.0]
    assert scores.tolist() == pytest.approx(sorted(expected, reverse=True)[:5]) and sum(reads) < 2500


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, "a", [1.0], "x", 1)], SCHEMA)
    assert hard_negatives.mine(alone, F.lit(True)).count() == 0
