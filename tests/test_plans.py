"""Physical plans: no cross products, no nested-loop joins, pruned scans."""

import pytest

from chainlens.plans import bitcoin, collectors, ethereum, health, mempool, prices, topic

from .conftest import data_dir

PLANS = [
    prices.quote_baselines, prices.coin_change_24h, prices.daily_top_movers, prices.coin_volatility_daily,
    prices.price_trend_fit, prices.spot_missing_coins, prices.history_coverage,
    topic.stream_indicators_batch, topic.market_report, topic.total_report, topic.late_price_messages,
    topic.price_message_quality, bitcoin.btc_tx_inputs, bitcoin.btc_tx_value_usd, bitcoin.btc_top_receivers,
    bitcoin.btc_confirmation_latency, bitcoin.btc_fee_rate_quantiles, ethereum.eth_top_recipients,
    ethereum.eth_label_directory, mempool.conversion_price_gaps, mempool.mempool_block_series,
    health.counter_series, health.health_report, health.metric_step_series, health.scrape_gaps,
    health.target_down_alerts_batch, health.run_uptime, collectors.collector_error_counts,
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", PLANS, ids=[p.__name__ for p in PLANS])
def test_no_cross_products(spark, plan):
    text = physical(plan(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text


def test_scans_read_only_needed_columns(spark):
    text = physical(health.delivery_error_rate_daily(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<instance:string,run_id:bigint,ts:timestamp,seq:bigint,outcome:string>" in text
    text = physical(prices.daily_quote_summary(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status_code), EqualTo(status_code,200)]" in text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("plan", PLANS, ids=[p.__name__ for p in PLANS])
def test_no_python_outside_page_parsing(spark, plan):
    text = physical(plan(spark, data_dir("sf0.001")))
    python = [n for n in PYTHON_NODES if n in text]
    if plan.__module__.endswith("ethereum"):
        assert python == ["MapInArrow"]
    else:
        assert python == []


def test_spread_adds_no_shuffle_to_wide_inputs(spark):
    from chainlens.session import spread

    wide = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, numPartitions=1)
    want = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert spread(narrow).rdd.getNumPartitions() == want
