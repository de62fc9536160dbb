"""Indicator arithmetic on single-coin vectors, with ANSI mode on and off."""

import math

import pytest
from pyspark.sql import functions as F

from chainlens.plans.topic import classify_records, indicators_from_records
from chainlens.sources.topics import RECORD_SCHEMA, current_total, decode_snapshots


def records(spark, values):
    rows = [(None, None if v is None else v.encode(), "crypto_prices", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    return df.withColumn("timestamp", F.timestamp_seconds(F.lit(1709337600) + F.col("offset")))


def btc(usd, base):
    parts = []
    if usd is not None:
        parts.append(f'"usd": {usd}')
    if base is not None:
        parts.append(f'"usd_yesterday": {base}')
    return '{"bitcoin": {' + ", ".join(parts) + "}}"


VECTORS = [
    # usd, usd_yesterday, diff, performance, growth
    ("110", "100", 10.0, 0.10000000000000009, 0.0039791533836266435),
    ("50", "100", -50.0, -0.5, -0.02846805884639414),
    ("100898.12", "100000.01", 898.1094, 0.00898109304835204, 3.7261118935227877e-4),
    ("0", "10", -10.0, -1.0, -1.0),
    ("5", "0", 5.0, None, None),
    ("-5", "10", -15.0, -1.5, float("nan")),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_single_coin_vectors(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = indicators_from_records(records(spark, [btc(u, b) for u, b, *_ in VECTORS]))
        got = {r["offset"]: r for r in df.collect()}
        for i, (_, _, d, p, g) in enumerate(VECTORS):
            r = got[i]
            assert r["btc_diff"] == pytest.approx(d, rel=1e-6)
            for name, want in (("btc_performance", p), ("btc_growth", g)):
                v = r[name]
                if want is None:
                    assert v is None
                elif math.isnan(want):
                    assert math.isnan(v)
                else:
                    assert v == pytest.approx(want, rel=1e-12)
            assert r["eth_diff"] is None
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_records_that_emit_nothing(spark):
    # Made-up malformed messages: not JSON, truncated, array, empty object, empty text, NULL,
    # a baseline missing, and a price written as text.
    bad = ["not json", '{"bitcoin": {"usd": 1', '[{"bitcoin": {"usd": 1}}]', "{}", "", None,
           btc("5", None), '{"bitcoin": {"usd": "12.5", "usd_yesterday": 10}}']
    assert indicators_from_records(records(spark, bad)).count() == 0


def test_text_price_does_not_hide_other_coin(spark):
    msg = '{"bitcoin": {"usd": "12.5", "usd_yesterday": 10}, "ethereum": {"usd": 4, "usd_yesterday": 2}}'
    r = indicators_from_records(records(spark, [msg])).first()
    assert r["btc_diff"] is None and r["eth_diff"] == 2.0


def test_nan_is_kept(spark):
    r = indicators_from_records(records(spark, ['{"bitcoin": {"usd": NaN, "usd_yesterday": 3}}'])).first()
    assert math.isnan(r["btc_diff"]) and math.isnan(r["btc_growth"])


def test_total_stays_in_float32(spark):
    msg = '{"bitcoin": {"usd": 100898.12}, "ethereum": {"usd": 3924.34}}'
    wide = decode_snapshots(records(spark, [msg]))
    assert wide.select(current_total().alias("t")).first()["t"] == 104822.4609375


def test_growth_law(spark):
    rows = [btc(str(u), str(b)) for u, b in [(101, 100), (37.5, 50.25), (1e5, 3.5), (2, 2)]]
    for r in indicators_from_records(records(spark, rows)).collect():
        assert (1 + r["btc_growth"]) ** 24 == pytest.approx(1 + r["btc_performance"], rel=1e-9)


def test_quality_classes(spark):
    # Made-up messages, one per class.
    both = '{"bitcoin": {"usd": 1, "usd_yesterday": %s}, "ethereum": {"usd": 2, "usd_yesterday": 3}}'
    msgs = ["oops", "{}", '{"bitcoin": {"usd": 1, "usd_yesterday": 2}}',
            '{"bitcoin": {"usd": "1", "usd_yesterday": 2}, "ethereum": {"usd": 2, "usd_yesterday": 3}}',
            both % "0", both % "NaN", both % "5"]
    got = [r["class"] for r in classify_records(records(spark, msgs)).orderBy("offset").collect()]
    assert got == ["malformed", "empty", "missing_coin", "missing_field", "zero_baseline", "complete", "complete"]


def test_quality_report_quarantines_malformed(spark, scratch):
    import os

    from chainlens.plans.topic import price_message_quality

    from .conftest import data_dir

    q = os.path.join(scratch, "quarantine")
    report = {r["class"]: r["n"] for r in price_message_quality(spark, data_dir("odd"), quarantine=q)
              .groupBy("class").agg(F.sum("n").alias("n")).collect()}
    kept = spark.read.parquet(q)
    assert kept.count() == report.get("malformed", 0) > 0
    assert {r["class"] for r in kept.select("class").distinct().collect()} == {"malformed"}
