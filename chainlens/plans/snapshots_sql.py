"""Reference SQL (DuckDB dialect) for the snapshot queries, over the landed
spot and history response tables registered as views.
"""

from .prices_sql import HISTORY_TICKS_SQL

# One snapshot per successful poll: bitcoin/ethereum USD prices and their first price 24 to 23 hours earlier.
STREAM_SNAPSHOTS_SQL = (
    "WITH ticks AS (" + HISTORY_TICKS_SQL + r"""),
r AS (
  SELECT poll_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM spot_responses WHERE status_code = 200 AND json_valid(body) GROUP BY poll_id
),
o AS (SELECT * FROM r WHERE json_type(body) = 'OBJECT'),
t AS (
  SELECT poll_id, fetched_at, coin, body,
         (CAST(epoch(date_trunc('second', fetched_at)) AS BIGINT) - 86400) * 1000 AS lo
  FROM o, (VALUES ('bitcoin'), ('ethereum')) v(coin)
),
px AS (
  SELECT poll_id, fetched_at, coin, lo,
    CASE WHEN json_type(body, '$."' || coin || '".usd') IN ('UBIGINT','BIGINT','DOUBLE')
         THEN CAST(json_extract(body, '$."' || coin || '".usd') AS DOUBLE) END AS price
  FROM t
),
tk AS (SELECT coin, price, response_id, seq, epoch_ms(ts) AS ms FROM ticks WHERE currency = 'usd'),
cand AS (
  SELECT px.poll_id, px.coin, tk.price AS baseline,
         row_number() OVER (PARTITION BY px.poll_id, px.coin ORDER BY tk.ms, tk.response_id, tk.seq) AS rn
  FROM px JOIN tk ON tk.coin = px.coin AND tk.ms BETWEEN px.lo AND px.lo + 3600000
),
b AS (SELECT px.poll_id, px.fetched_at, px.coin, px.price, cand.baseline FROM px
      LEFT JOIN cand ON cand.poll_id = px.poll_id AND cand.coin = px.coin AND cand.rn = 1)
SELECT poll_id, any_value(fetched_at) AS fetched_at,
  max(price) FILTER (WHERE coin = 'bitcoin') AS bitcoin_usd,
  max(baseline) FILTER (WHERE coin = 'bitcoin') AS bitcoin_usd_yesterday,
  max(price) FILTER (WHERE coin = 'ethereum') AS ethereum_usd,
  max(baseline) FILTER (WHERE coin = 'ethereum') AS ethereum_usd_yesterday
FROM b GROUP BY poll_id
"""
)

# Every version of each snapshot: its prices as known at the poll and at each later response that changes one.
SNAPSHOT_REVISIONS_SQL = (
    "WITH ticks AS (" + HISTORY_TICKS_SQL + "), s AS (" + STREAM_SNAPSHOTS_SQL + r"""),
h AS (SELECT DISTINCT response_id, fetched_at FROM history_responses),
tk AS (SELECT coin, price, response_id, seq, epoch_ms(ts) AS ms, h.fetched_at AS known_at
       FROM ticks JOIN h USING (response_id) WHERE currency = 'usd'),
near AS (
  SELECT poll_id, coin, price, response_id, seq, ms, greatest(known_at, s.fetched_at) AS known_at FROM s JOIN tk
  ON coin IN ('bitcoin', 'ethereum') AND ms - (CAST(epoch(date_trunc('second', s.fetched_at)) AS BIGINT) - 86400) * 1000 BETWEEN 0 AND 3600000
),
moments AS (SELECT poll_id, fetched_at AS since FROM s UNION SELECT poll_id, known_at FROM near),
known AS (
  SELECT m.poll_id, m.since,
    arg_min(price, (ms, response_id, seq)) FILTER (WHERE coin = 'bitcoin') AS b,
    arg_min(price, (ms, response_id, seq)) FILTER (WHERE coin = 'ethereum') AS e
  FROM moments m LEFT JOIN near n ON n.poll_id = m.poll_id AND n.known_at <= m.since GROUP BY ALL
),
turns AS (
  SELECT *, lag(since) OVER w IS NOT NULL AND b IS NOT DISTINCT FROM lag(b) OVER w AND e IS NOT DISTINCT FROM lag(e) OVER w AS same
  FROM known WINDOW w AS (PARTITION BY poll_id ORDER BY since)
)
SELECT poll_id, CAST(row_number() OVER w AS INT) AS version, since AS valid_from, lead(since) OVER w AS valid_to,
       bitcoin_usd, b AS bitcoin_usd_yesterday, ethereum_usd, e AS ethereum_usd_yesterday
FROM turns JOIN s USING (poll_id) WHERE NOT same WINDOW w AS (PARTITION BY poll_id ORDER BY since)
"""
)

# Indicators of each snapshot after rounding its four prices to 32-bit floats.
POLL_INDICATORS_SQL = (
    "WITH s AS (" + STREAM_SNAPSHOTS_SQL + r"""),
f AS (SELECT poll_id, fetched_at, CAST(bitcoin_usd AS FLOAT) AS bu, CAST(bitcoin_usd_yesterday AS FLOAT) AS bb,
             CAST(ethereum_usd AS FLOAT) AS eu, CAST(ethereum_usd_yesterday AS FLOAT) AS eb FROM s),
i AS (
  SELECT poll_id, fetched_at,
    bu - bb AS btc_diff,
    CASE WHEN bb <> 0 THEN CAST(bu AS DOUBLE) / CAST(bb AS DOUBLE) - 1 END AS btc_performance,
    CASE WHEN bb <> 0 THEN pow(CAST(bu AS DOUBLE) / CAST(bb AS DOUBLE), 1.0 / 24) - 1 END AS btc_growth,
    eu - eb AS eth_diff,
    CASE WHEN eb <> 0 THEN CAST(eu AS DOUBLE) / CAST(eb AS DOUBLE) - 1 END AS eth_performance,
    CASE WHEN eb <> 0 THEN pow(CAST(eu AS DOUBLE) / CAST(eb AS DOUBLE), 1.0 / 24) - 1 END AS eth_growth
  FROM f
)
SELECT * FROM i
WHERE coalesce(btc_diff, btc_performance, btc_growth, eth_diff, eth_performance, eth_growth) IS NOT NULL
"""
)

# The six gauges that each poll's indicator message sets; a missing indicator is 0.
LIVE_MARKET_MONITOR_SQL = (
    "WITH p AS (" + POLL_INDICATORS_SQL + ")\n"
    + "UNION ALL ".join(
        f"SELECT poll_id, '{m}' AS metric, fetched_at AS ts, coalesce(CAST({m} AS DOUBLE), 0) AS value FROM p\n"
        for m in ("btc_diff", "btc_performance", "btc_growth", "eth_diff", "eth_performance", "eth_growth")
    )
)
