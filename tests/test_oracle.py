"""Every query with reference SQL returns the same rows as the SQL run by DuckDB
on the same landed tables, on sf0.01 and on the small tables with odd rows."""

import pytest

from chainlens.plans import backtest, bitcoin, bitcoin_sql, collectors, collectors_sql, health, health_sql, history, history_sql
from chainlens.plans import market_history, mempool, mempool_sql, metrics_sql, prices, prices_sql, rollups, snapshots, snapshots_sql, topic, topic_sql
from chainlens.streaming import jobs, monitor, moves
from chainlens.streaming import snapshots as live_snapshots

from .compare import assert_same_rows, duck
from .conftest import data_dir

CASES = [
    (prices.spot_quotes, prices_sql.SPOT_QUOTES_SQL, ["poll_id", "coin", "currency"]),
    (prices.history_ticks, prices_sql.HISTORY_TICKS_SQL, ["response_id", "seq"]),
    (prices.quote_baselines, prices_sql.QUOTE_BASELINES_SQL, ["poll_id", "coin", "currency"]),
    (prices.coin_change_24h, prices_sql.COIN_CHANGE_24H_SQL, ["poll_id", "coin", "currency"]),
    (prices.baseline_coverage, prices_sql.BASELINE_COVERAGE_SQL, ["coin", "currency", "day"]),
    (prices.daily_quote_summary, prices_sql.DAILY_QUOTE_SUMMARY_SQL, ["coin", "currency", "day"]),
    (prices.daily_top_movers, prices_sql.DAILY_TOP_MOVERS_SQL, ["day", "direction", "rank"]),
    (prices.spot_missing_coins, prices_sql.SPOT_MISSING_COINS_SQL, ["poll_id", "coin"]),
    (prices.history_coverage, prices_sql.HISTORY_COVERAGE_SQL, ["coin", "currency", "day"]),
    (prices.coin_volatility_daily, prices_sql.COIN_VOLATILITY_DAILY_SQL, ["coin", "currency", "day"]),
    (prices.price_trend_fit, prices_sql.PRICE_TREND_FIT_SQL, ["coin", "day"]),
    (prices.coin_return_correlation, prices_sql.COIN_RETURN_CORRELATION_SQL, ["coin_a", "coin_b"]),
    (jobs.stream_latest_quotes, prices_sql.STREAM_LATEST_QUOTES_SQL, ["coin", "currency"]),
    (live_snapshots.stream_snapshots, snapshots_sql.STREAM_SNAPSHOTS_SQL, ["poll_id"]),
    (live_snapshots.snapshot_revisions, snapshots_sql.SNAPSHOT_REVISIONS_SQL, ["poll_id", "version"]),
    (snapshots.poll_indicators, snapshots_sql.POLL_INDICATORS_SQL, ["poll_id"]),
    (jobs.stream_indicators, topic_sql.STREAM_INDICATORS_SQL, ["partition", "offset"]),
    (topic.indicator_backfill, topic_sql.INDICATOR_BACKFILL_SQL, ["partition", "offset"]),
    (topic.gauge_updates, topic_sql.GAUGE_UPDATES_SQL, ["partition", "offset"]),
    (jobs.stream_gauges, topic_sql.STREAM_GAUGES_SQL, ["metric"]),
    (topic.market_report, topic_sql.MARKET_REPORT_SQL, ["ts"]),
    (topic.price_message_quality, topic_sql.PRICE_MESSAGE_QUALITY_SQL, ["day", "class"]),
    (topic.late_price_messages, topic_sql.LATE_PRICE_MESSAGES_SQL, ["partition", "offset"]),
    (topic.decode_prices, topic_sql.DECODE_PRICES_SQL, ["topic", "partition", "offset"]),
    (topic.batch_total_usd, topic_sql.BATCH_TOTAL_USD_SQL, ["ts"]),
    (bitcoin.btc_tx_validation, bitcoin_sql.BTC_TX_VALIDATION_SQL, ["source", "response_id"]),
    (topic.flatten_prices, topic_sql.FLATTEN_PRICES_SQL, ["topic", "partition", "offset", "coin"]),
    (topic.latest_gauges_table, topic_sql.STREAM_GAUGES_SQL, ["metric"]),
    (health.delivery_counts_table, health_sql.DELIVERY_COUNTS_SQL, ["instance", "run_id"]),
    (health.duration_summaries_table, health_sql.DURATION_SUMMARIES_SQL, ["instance", "run_id", "metric"]),
    (bitcoin.btc_mempool_transactions, bitcoin_sql.BTC_MEMPOOL_TRANSACTIONS_SQL, ["response_id", "pos"]),
    (bitcoin.btc_tx_inputs, bitcoin_sql.BTC_TX_INPUTS_SQL, ["txid", "pos"]),
    (bitcoin.btc_tx_outputs, bitcoin_sql.BTC_TX_OUTPUTS_SQL, ["txid", "pos"]),
    (bitcoin.btc_output_type_mix, bitcoin_sql.BTC_OUTPUT_TYPE_MIX_SQL, ["day", "script_type"]),
    (bitcoin.btc_top_receivers, bitcoin_sql.BTC_TOP_RECEIVERS_SQL, ["rank"]),
    (bitcoin.btc_confirmation_latency, bitcoin_sql.BTC_CONFIRMATION_LATENCY_SQL, ["txid"]),
    (bitcoin.btc_tx_value_usd, bitcoin_sql.BTC_TX_VALUE_USD_SQL, ["response_id", "pos"]),
    (mempool.mempool_feed_frames, mempool_sql.MEMPOOL_FEED_FRAMES_SQL, ["frame_id", "key"]),
    (mempool.mempool_block_series, mempool_sql.MEMPOOL_BLOCK_SERIES_SQL, ["height"]),
    (mempool.mempool_size_series, mempool_sql.MEMPOOL_SIZE_SERIES_SQL, ["minute"]),
    (jobs.mempool_fee_windows, mempool_sql.MEMPOOL_FEE_WINDOWS_SQL, ["window_start"]),
    (jobs.mempool_channel_counts, mempool_sql.MEMPOOL_CHANNEL_COUNTS_SQL, ["hour", "key"]),
    (mempool.conversion_price_gaps, mempool_sql.CONVERSION_PRICE_GAPS_SQL, ["frame_id"]),
    (health.delivery_error_rate_daily, health_sql.DELIVERY_ERROR_RATE_DAILY_SQL, ["instance", "day"]),
    (health.run_uptime, health_sql.RUN_UPTIME_SQL, ["instance", "run_id"]),
    (health.counter_series, health_sql.COUNTER_SERIES_SQL, ["instance", "run_id", "ts"]),
    (health.scrape_target_availability, health_sql.SCRAPE_TARGET_AVAILABILITY_SQL, ["job", "instance", "day"]),
    (health.scrape_gaps, health_sql.SCRAPE_GAPS_SQL, ["job", "instance", "gap_start"]),
    (jobs.target_down_alerts, health_sql.TARGET_DOWN_ALERTS_SQL, ["job", "instance", "down_from"]),
    (health.metric_step_series, health_sql.METRIC_STEP_SERIES_SQL, ["job", "instance", "metric", "ts"]),
    (health.health_report, health_sql.HEALTH_REPORT_SQL, ["ts", "job", "instance", "metric"]),
    (jobs.stream_delivery_counts, health_sql.STREAM_DELIVERY_COUNTS_SQL, ["instance", "run_id", "metric"]),
    (collectors.collector_error_counts, collectors_sql.COLLECTOR_ERROR_COUNTS_SQL, ["source", "day", "status_code"]),
    (jobs.collector_rejects, collectors_sql.COLLECTOR_REJECTS_SQL, ["source", "id"]),
    (history.history_refetch_plan, history_sql.HISTORY_REFETCH_PLAN_SQL, ["coin", "currency", "range_from"]),
    (history.market_dominance_daily, history_sql.MARKET_DOMINANCE_DAILY_SQL, ["day", "coin"]),
    (market_history.market_history, history_sql.MARKET_HISTORY_SQL, ["coin", "currency", "ts"]),
    (backtest.indicator_backtest, history_sql.INDICATOR_BACKTEST_SQL, ["coin"]),
    (rollups.metric_rollups, metrics_sql.METRIC_ROLLUPS_SQL, ["level", "job", "instance", "metric", "ts"]),
    (moves.price_move_alerts, history_sql.PRICE_MOVE_ALERTS_SQL, ["coin", "poll_id"]),
    (monitor.live_market_monitor, snapshots_sql.LIVE_MARKET_MONITOR_SQL, ["poll_id", "metric"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, tables, query, sql, key):
    d = data_dir(tables)
    actual = query(spark, d).toPandas()
    expected = duck(d).execute(sql).df()
    assert_same_rows(actual, expected, key)
