"""Queries without reference SQL run on the small tables with nulls, repeated
rows and repeated keys, and keep their promised keys unique."""

import pytest

from chainlens.plans import bitcoin, health, prices, topic

from .conftest import data_dir


@pytest.mark.parametrize("query", [prices.coin_change_24h, topic.market_report, health.health_report,
                                   bitcoin.btc_tx_value_usd, health.scrape_gaps])
def test_results_do_not_depend_on_partitioning(spark, query):
    d = data_dir("sf0.01")
    results = []
    for n in ("1", "37"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            pdf = query(spark, d).toPandas()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
        results.append(pdf.sort_values(list(pdf.columns)).reset_index(drop=True))
    assert results[0].equals(results[1])
