"""Reference SQL (DuckDB dialect) for the metric store's levels, over the landed tables."""

from .topic_sql import BATCH_TOTAL_USD_SQL, GAUGE_UPDATES_SQL

# Every job's metrics after each event: scrapes, running counters and summaries of each run, gauges, batch totals.
METRIC_VALUES_SQL = (
    r"""
WITH s AS (
  SELECT run_id, seq, any_value(instance) AS instance, any_value(ts) AS ts, any_value(outcome) AS outcome
  FROM send_log GROUP BY run_id, seq
),
c AS (
  SELECT instance, ts, count(*) FILTER (WHERE outcome = 'ok') OVER w AS sent, count(*) FILTER (WHERE outcome = 'async_error') OVER w AS failed
  FROM s WINDOW w AS (PARTITION BY instance, run_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING)
),
t AS (
  SELECT instance, metric, ts, count(*) OVER w AS n, sum(seconds) OVER w AS total FROM (SELECT DISTINCT * FROM op_timings)
  WINDOW w AS (PARTITION BY instance, run_id, metric ORDER BY ts, seconds ROWS UNBOUNDED PRECEDING)
),
g AS ("""
    + GAUGE_UPDATES_SQL
    + "), b AS ("
    + BATCH_TOTAL_USD_SQL
    + r""")
SELECT job, instance, metric, ts, value FROM (SELECT DISTINCT * FROM scrape_samples)
UNION ALL SELECT 'crypto_producer', instance, 'messages_sent_total', ts, CAST(sent AS DOUBLE) FROM c
UNION ALL SELECT 'crypto_producer', instance, 'errors_sending_total', ts, CAST(failed AS DOUBLE) FROM c
UNION ALL SELECT 'crypto_producer', instance, metric || '_count', ts, CAST(n AS DOUBLE) FROM t
UNION ALL SELECT 'crypto_producer', instance, metric || '_sum', ts, total FROM t
UNION ALL SELECT 'crypto_consumer', 'crypto-consumer:8002', metric, ts, value FROM (
  UNPIVOT (SELECT "timestamp" AS ts, btc_diff, btc_performance, btc_growth, eth_diff, eth_performance, eth_growth FROM g)
  ON btc_diff, btc_performance, btc_growth, eth_diff, eth_performance, eth_growth INTO NAME metric VALUE value)
UNION ALL SELECT 'spark_consumer', 'spark-consumer:8001', 'total_usd', ts, CAST(total_usd AS DOUBLE) FROM b
"""
)

# The values of each minute, hour and day; counters also by how much they rose.
METRIC_ROLLUPS_SQL = (
    "WITH v AS (" + METRIC_VALUES_SQL + r"""),
p AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, metric ORDER BY ts, value) AS before FROM v),
r AS (
  SELECT *, CASE WHEN regexp_matches(metric, '_(total|count|sum)$')
                 THEN CASE WHEN before IS NULL OR value < before THEN value ELSE value - before END END AS rise FROM p
)
SELECT level, job, instance, metric, date_trunc(level, ts) AS ts, count(*) AS n, arg_max(value, (ts, value)) AS last_value,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, sum(rise) AS increase
FROM r, (VALUES ('minute'), ('hour'), ('day')) AS l(level) GROUP BY ALL
"""
)
