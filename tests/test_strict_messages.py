"""Price messages are read strictly; made-up malformed ones yield nothing."""

from __future__ import annotations

import math
from types import SimpleNamespace

import pytest

from chainlens import session
from chainlens.plans.topic import classify_records
from chainlens.sources.topics import decode_snapshots

GOOD = '"ethereum": {"usd": 2.0, "usd_yesterday": 1.0}'
CASES = [
    ('{"bitcoin": {"usd": 10.0, "usd_yesterday": 5.0}, ' + GOOD + "}", 10.0, "complete"),
    ('{"bitcoin": {"usd": "NaN", "usd_yesterday": 5.0}, ' + GOOD + "}", None, "missing_field"),
    ('{"bitcoin": {"usd": "Infinity", "usd_yesterday": 5.0}, ' + GOOD + "}", None, "missing_field"),
    ('{"bitcoin": {"usd": NaN, "usd_yesterday": 5.0}, ' + GOOD + "}", math.nan, "complete"),
    ('{"bitcoin": {"usd": 10.0, "usd_yesterday": 5.0}, ' + GOOD + "} trailing", None, "malformed"),
    ("{'bitcoin': {'usd': 10.0, 'usd_yesterday': 5.0}}", None, "malformed"),
    ("[1]", None, "malformed"),
    ("{}", None, "empty"),
    ("", None, "malformed"),
]


def test_values_and_classes(spark):
    rows = spark.createDataFrame([(i, bytearray(c[0].encode())) for i, c in enumerate(CASES)], "offset long, value binary")
    prices = {r.offset: r.bitcoin_usd for r in decode_snapshots(rows).collect()}
    classes = {r.offset: r["class"] for r in classify_records(rows).collect()}
    for i, (text, price, kind) in enumerate(CASES):
        assert classes[i] == kind, text
        assert prices[i] == price or (price is not None and math.isnan(price) and math.isnan(prices[i])), text


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    monkeypatch.setattr(session, "_context", lambda spark: context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: default)))
