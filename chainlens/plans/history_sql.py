"""Reference SQL (DuckDB dialect) for the queries on gaps and market shares of the price history."""

from .prices_sql import COIN_CHANGE_24H_SQL, QUOTE_BASELINES_SQL, SPOT_QUOTES_SQL

# Hour-long ranges a day before each quote without a baseline, merged; requests are counted by overlap.
HISTORY_REFETCH_PLAN_SQL = (
    "WITH q AS (" + QUOTE_BASELINES_SQL + r"""),
s AS (SELECT coin, currency, CAST(floor(epoch(ts)) AS BIGINT) - 86400 AS a FROM q WHERE baseline IS NULL),
l AS (SELECT *, a - lag(a) OVER (PARTITION BY coin, currency ORDER BY a) AS gap FROM s),
g AS (SELECT *, sum(CASE WHEN gap <= 3600 THEN 0 ELSE 1 END) OVER (PARTITION BY coin, currency ORDER BY a) AS grp FROM l),
r AS (SELECT coin, currency, min(a) AS range_from, max(a) + 3600 AS range_to, count(*) AS n_quotes FROM g GROUP BY coin, currency, grp)
SELECT r.coin, r.currency, r.range_from, r.range_to, r.n_quotes, count(DISTINCT h.response_id) AS n_tried
FROM r LEFT JOIN history_responses h
  ON h.coin = r.coin AND h.currency = r.currency AND h.range_from <= r.range_to AND h.range_to >= r.range_from
GROUP BY ALL
"""
)

# Last known market capitalization of every coin per day, its share of the day's total and its rank.
MARKET_DOMINANCE_DAILY_SQL = r"""
WITH h AS (
  SELECT response_id, any_value(coin) AS coin, json_extract(any_value(body), '$.market_caps[*]') AS caps
  FROM history_responses WHERE status_code = 200 AND currency = 'usd' AND json_valid(body) GROUP BY response_id
),
e AS (SELECT response_id, coin, unnest(caps) AS el, generate_subscripts(caps, 1) AS seq FROM h),
p AS (
  SELECT response_id, coin, seq, CAST(json_extract(el, '$[0]') AS BIGINT) AS ms, CAST(json_extract(el, '$[1]') AS DOUBLE) AS cap FROM e
  WHERE json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT') AND json_type(el, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
),
d AS (
  SELECT coin, CAST(make_timestamp(ms * 1000) AS DATE) AS day, cap FROM p
  QUALIFY row_number() OVER (PARTITION BY coin, day ORDER BY ms DESC, response_id, seq) = 1
),
days AS (
  SELECT coin, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM d), INTERVAL 1 DAY)) AS DATE) AS day FROM d GROUP BY coin
),
known AS (SELECT days.day, days.coin, d.cap AS market_cap FROM days ASOF JOIN d ON days.coin = d.coin AND days.day >= d.day)
SELECT day, coin, market_cap, market_cap / nullif(sum(market_cap) OVER (PARTITION BY day), 0) AS share,
       row_number() OVER (PARTITION BY day ORDER BY market_cap DESC, coin) AS rank
FROM known
"""

# Runs of consecutive US-dollar quotes at least 5 % above or below the price a day earlier.
PRICE_MOVE_ALERTS_SQL = (
    "WITH c AS (" + COIN_CHANGE_24H_SQL + r"""),
s AS (
  SELECT *, CASE WHEN performance >= 0.05 THEN 'up' WHEN performance <= -0.05 THEN 'down' ELSE 'calm' END AS side,
         lead(ts) OVER (PARTITION BY coin ORDER BY ts, poll_id) AS following
  FROM c WHERE currency = 'usd' AND performance IS NOT NULL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY coin ORDER BY ts, poll_id)
          - row_number() OVER (PARTITION BY coin, side ORDER BY ts, poll_id) AS run FROM s
)
SELECT coin, arg_min(poll_id, (ts, poll_id)) AS poll_id, side AS direction, min(ts) AS started_at, max(ts) AS last_at,
       count(*) AS n_quotes, CASE WHEN side = 'up' THEN max(performance) ELSE min(performance) END AS peak,
       CASE WHEN count(following) = count(*) THEN max(following) END AS ended_at
FROM r WHERE side <> 'calm' GROUP BY coin, side, run
"""
)

# Each 24-hour change in US dollars against the move to the first quote 24 to 25 hours later.
INDICATOR_BACKTEST_SQL = (
    "WITH c AS (" + COIN_CHANGE_24H_SQL + "), q AS (" + SPOT_QUOTES_SQL + r"""),
m AS (
  SELECT c.coin, c.performance AS p, arg_min(q.price, (q.ts, q.poll_id)) / any_value(c.price) - 1 AS o
  FROM c JOIN q ON q.coin = c.coin AND q.currency = 'usd' AND q.ts BETWEEN c.ts + INTERVAL 24 HOUR AND c.ts + INTERVAL 25 HOUR
  WHERE c.currency = 'usd' AND c.price > 0 AND c.performance IS NOT NULL GROUP BY c.coin, c.poll_id, c.performance
)
SELECT coin, count(*) AS n, CASE WHEN min(p) < max(p) AND min(o) < max(o) THEN corr(p, o) END AS correlation,
       avg(CASE WHEN p > 0 AND o > 0 OR p < 0 AND o < 0 THEN 1.0 ELSE 0 END) AS hit_rate,
       avg(o) FILTER (WHERE p > 0) AS outcome_after_rise, avg(o) FILTER (WHERE p < 0) AS outcome_after_fall
FROM m GROUP BY coin
"""
)

# Every time with a point in any array of any response; each value from the lowest response that has one.
MARKET_HISTORY_SQL = r"""
WITH h AS (
  SELECT response_id, any_value(coin) AS coin, any_value(currency) AS currency, any_value(body) AS body
  FROM history_responses WHERE status_code = 200 AND json_valid(body) GROUP BY response_id
),
a AS (
  SELECT response_id, coin, currency, name, json_extract(json_extract(body, '$.' || name), '$[*]') AS list
  FROM h, (VALUES ('prices'), ('market_caps'), ('total_volumes')) AS n(name) WHERE json_type(body) = 'OBJECT'
),
e AS (SELECT * EXCLUDE list, unnest(list) AS el, generate_subscripts(list, 1) AS seq FROM a),
p AS (
  SELECT response_id, coin, currency, name, seq, make_timestamp(CAST(json_extract(el, '$[0]') AS BIGINT) * 1000) AS ts,
         CAST(json_extract(el, '$[1]') AS DOUBLE) AS value FROM e
  WHERE json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT') AND json_type(el, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT coin, currency, ts, CAST(ts AS DATE) AS day,
       arg_min(value, (response_id, seq)) FILTER (WHERE name = 'prices') AS price,
       arg_min(value, (response_id, seq)) FILTER (WHERE name = 'market_caps') AS market_cap,
       arg_min(value, (response_id, seq)) FILTER (WHERE name = 'total_volumes') AS volume,
       count(DISTINCT response_id) AS n_responses
FROM p GROUP BY coin, currency, ts
"""
