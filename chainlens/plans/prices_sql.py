"""Reference SQL (DuckDB dialect) for the price queries, over the landed tables
registered as views under their own names.  The tests run these next to the
Spark plans on the same tables and compare the rows.
"""

# Spot quotes: one row per poll, requested coin and requested currency with a JSON-number price.
SPOT_QUOTES_SQL = r"""
WITH r AS (
  SELECT poll_id, any_value(fetched_at) AS fetched_at, any_value(requested_ids) AS requested_ids,
         any_value(requested_currencies) AS requested_currencies, any_value(body) AS body
  FROM spot_responses
  WHERE status_code = 200 AND json_valid(body)
  GROUP BY poll_id
),
o AS (SELECT * FROM r WHERE json_type(body) = 'OBJECT'),
c AS (SELECT DISTINCT poll_id, fetched_at, body, requested_currencies,
             trim(unnest(string_split(requested_ids, ','))) AS coin FROM o),
cc AS (SELECT DISTINCT poll_id, fetched_at, body, coin,
              trim(unnest(string_split(requested_currencies, ','))) AS currency FROM c),
q AS (
  SELECT poll_id, coin, currency, fetched_at AS ts,
         json_extract(body, '$."' || coin || '"') AS co
  FROM cc
),
v AS (
  SELECT poll_id, coin, currency, ts,
         CASE WHEN json_type(co) = 'OBJECT' THEN json_extract(co, '$."' || currency || '"') END AS pv,
         CASE WHEN json_type(co) = 'OBJECT' THEN json_extract(co, '$.last_updated_at') END AS lu
  FROM q
)
SELECT poll_id, coin, currency, ts, CAST(pv AS DOUBLE) AS price,
       CASE WHEN json_type(lu) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN to_timestamp(CAST(lu AS DOUBLE)) END AS last_updated_at
FROM v
WHERE json_type(pv) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

# History ticks: every [ms, price] element with integer ms and numeric price of successful responses.
HISTORY_TICKS_SQL = r"""
WITH h AS (
  SELECT response_id, any_value(coin) AS coin, any_value(currency) AS currency, any_value(body) AS body
  FROM history_responses
  WHERE status_code = 200 AND json_valid(body)
  GROUP BY response_id
),
a AS (
  SELECT response_id, coin, currency, json_extract(body, '$.prices') AS prices FROM h
  WHERE json_type(body) = 'OBJECT'
),
e AS (
  SELECT response_id, coin, currency,
         unnest(json_extract(prices, '$[*]')) AS el,
         generate_subscripts(json_extract(prices, '$[*]'), 1) - 1 AS seq
  FROM a WHERE json_type(prices) = 'ARRAY'
)
SELECT response_id, CAST(seq AS INTEGER) AS seq, coin, currency,
       make_timestamp(CAST(json_extract(el, '$[0]') AS BIGINT) * 1000) AS ts,
       CAST(json_extract(el, '$[1]') AS DOUBLE) AS price
FROM e
WHERE json_type(el) = 'ARRAY'
  AND json_type(el, '$[0]') IN ('UBIGINT', 'BIGINT')
  AND json_type(el, '$[1]') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

# Quote baselines: first history point in [t - 86400 s, t - 82800 s], t = quote time floored to the second.
QUOTE_BASELINES_SQL = (
    "WITH quotes AS (" + SPOT_QUOTES_SQL + "), ticks AS (" + HISTORY_TICKS_SQL + r"""),
tk AS (SELECT coin, currency, ts, price, response_id, seq, epoch_ms(ts) AS ms FROM ticks),
ql AS (SELECT poll_id, coin, currency, ts, price,
              (CAST(epoch(date_trunc('second', ts)) AS BIGINT) - 86400) * 1000 AS lo FROM quotes),
cand AS (
  SELECT ql.poll_id, ql.coin, ql.currency, tk.price AS baseline, tk.ts AS baseline_ts,
         row_number() OVER (PARTITION BY ql.poll_id, ql.coin, ql.currency
                            ORDER BY tk.ms, tk.response_id, tk.seq) AS rn
  FROM ql JOIN tk ON tk.coin = ql.coin AND tk.currency = ql.currency
   AND tk.ms BETWEEN ql.lo AND ql.lo + 3600000
)
SELECT ql.poll_id, ql.coin, ql.currency, ql.ts, ql.price, cand.baseline, cand.baseline_ts
FROM ql LEFT JOIN cand ON cand.poll_id = ql.poll_id AND cand.coin = ql.coin
 AND cand.currency = ql.currency AND cand.rn = 1
"""
)

# 24-hour change of every quote against its baseline, in doubles.
COIN_CHANGE_24H_SQL = (
    "WITH qb AS (" + QUOTE_BASELINES_SQL + r""")
SELECT poll_id, coin, currency, ts, price, baseline,
       price - baseline AS diff,
       CASE WHEN baseline <> 0 THEN price / baseline - 1 END AS performance,
       CASE WHEN baseline <> 0 THEN pow(price / baseline, 1.0 / 24) - 1 END AS growth
FROM qb
"""
)

# Daily open/high/low/close of every coin and currency.
DAILY_QUOTE_SUMMARY_SQL = "WITH q AS (" + SPOT_QUOTES_SQL + r""")
SELECT coin, currency, CAST(ts AS DATE) AS day,
  arg_min(price, (ts, poll_id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (ts, poll_id)) AS close, count(*) AS n
FROM q GROUP BY ALL
"""

# Share of quotes per coin, currency and day that found a baseline.
BASELINE_COVERAGE_SQL = "WITH qb AS (" + QUOTE_BASELINES_SQL + r""")
SELECT coin, currency, CAST(ts AS DATE) AS day, count(*) AS n_quotes, count(baseline) AS n_with_baseline,
       count(baseline) / count(*) AS coverage
FROM qb GROUP BY ALL
"""

# Five best and five worst coins per day by their latest USD 24-hour performance.
DAILY_TOP_MOVERS_SQL = "WITH ch AS (" + COIN_CHANGE_24H_SQL + r"""),
f AS (SELECT * FROM ch WHERE currency = 'usd' AND performance IS NOT NULL AND NOT isnan(performance)),
l AS (SELECT CAST(ts AS DATE) AS day, coin, arg_max(performance, (ts, poll_id)) AS performance,
             arg_max(price, (ts, poll_id)) AS price FROM f GROUP BY ALL),
r AS (
  SELECT day, 'up' AS direction, CAST(row_number() OVER (PARTITION BY day ORDER BY performance DESC, coin) AS INTEGER) AS rank, coin, performance, price FROM l
  UNION ALL
  SELECT day, 'down', CAST(row_number() OVER (PARTITION BY day ORDER BY performance ASC, coin) AS INTEGER), coin, performance, price FROM l
)
SELECT * FROM r WHERE rank <= 5
"""

# Requested coins without a usable price in a successful poll.
SPOT_MISSING_COINS_SQL = r"""
WITH r AS (
  SELECT poll_id, any_value(fetched_at) AS fetched_at, any_value(requested_ids) AS requested_ids,
         any_value(requested_currencies) AS requested_currencies, any_value(body) AS body
  FROM spot_responses WHERE status_code = 200 AND json_valid(body) GROUP BY poll_id
),
o AS (SELECT * FROM r WHERE json_type(body) = 'OBJECT'),
c AS (SELECT DISTINCT poll_id, fetched_at, body, requested_currencies, trim(unnest(string_split(requested_ids, ','))) AS coin FROM o),
x AS (
  SELECT poll_id, fetched_at, coin, json_extract(body, '$."' || coin || '"') AS co,
         list_distinct(list_transform(string_split(requested_currencies, ','), lambda s: trim(s))) AS curs
  FROM c
)
SELECT poll_id, coin, fetched_at,
  CASE WHEN coalesce(json_type(co), '') <> 'OBJECT' THEN 'absent' ELSE 'no_price' END AS reason
FROM x
WHERE coalesce(json_type(co), '') <> 'OBJECT'
   OR NOT coalesce(list_bool_or(list_transform(curs, lambda k: coalesce(json_type(co, '$."' || k || '"'), '') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))), FALSE)
"""

# Outcome of every distinct history response per coin, currency and day.
HISTORY_COVERAGE_SQL = r"""
WITH h AS (
  SELECT response_id, any_value(coin) AS coin, any_value(currency) AS currency, any_value(fetched_at) AS fetched_at,
         any_value(status_code) AS status_code, any_value(body) AS body
  FROM history_responses GROUP BY response_id
),
p AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.prices') = 'ARRAY'
                 THEN json_extract(body, '$.prices[*]') END AS els
  FROM h
),
n AS (
  SELECT *, CASE WHEN els IS NOT NULL THEN coalesce(list_count(list_filter(els, lambda e:
      json_type(e) = 'ARRAY' AND coalesce(json_type(e, '$[0]'), '') IN ('UBIGINT', 'BIGINT')
      AND coalesce(json_type(e, '$[1]'), '') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))), 0) END AS good
  FROM p
),
c AS (
  SELECT coin, currency, fetched_at,
    CASE WHEN status_code = 200 AND els IS NOT NULL AND good > 0 THEN 'ok'
         WHEN status_code = 200 AND els IS NOT NULL THEN 'empty' ELSE 'error' END AS outcome, good
  FROM n
)
SELECT coin, currency, CAST(fetched_at AS DATE) AS day, count(*) AS n_responses,
  count(*) FILTER (WHERE outcome = 'ok') AS n_ok, count(*) FILTER (WHERE outcome = 'empty') AS n_empty,
  count(*) FILTER (WHERE outcome = 'error') AS n_error,
  CAST(coalesce(sum(good) FILTER (WHERE outcome = 'ok'), 0) AS BIGINT) AS n_points
FROM c GROUP BY ALL
"""

# Daily volatility of log returns between consecutive distinct history points.
COIN_VOLATILITY_DAILY_SQL = "WITH t AS (" + HISTORY_TICKS_SQL + r"""),
p AS (SELECT coin, currency, ts, any_value(price) AS price FROM t GROUP BY ALL),
r AS (
  SELECT coin, currency, CAST(ts AS DATE) AS day, price,
         lag(price) OVER (PARTITION BY coin, currency, CAST(ts AS DATE) ORDER BY ts) AS prev
  FROM p
)
SELECT coin, currency, day, count(*) AS n_points,
  count(*) FILTER (WHERE prev > 0 AND price > 0) AS n_returns,
  CASE WHEN count(*) FILTER (WHERE prev > 0 AND price > 0) >= 2
       THEN stddev_samp(ln(price / prev)) FILTER (WHERE prev > 0 AND price > 0) END AS volatility
FROM r GROUP BY ALL
"""

# Daily least-squares fit of log USD price against hours since midnight.
PRICE_TREND_FIT_SQL = "WITH q AS (" + SPOT_QUOTES_SQL + r"""),
x AS (
  SELECT coin, CAST(ts AS DATE) AS day, ts, (epoch_us(ts) - epoch_us(CAST(CAST(ts AS DATE) AS TIMESTAMPTZ))) / 3600e6 AS x,
         ln(price) AS y
  FROM q WHERE currency = 'usd' AND price > 0
)
SELECT coin, day, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN min(y) <> max(y) THEN regr_r2(y, x) END AS r2
FROM x GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT ts) >= 2
"""

# Pearson correlation of hourly USD log returns for every coin pair with at least 24 common hours.
COIN_RETURN_CORRELATION_SQL = "WITH q AS (" + SPOT_QUOTES_SQL + r"""),
h AS (
  SELECT coin, date_trunc('hour', ts) AS hour, arg_max(price, (ts, poll_id)) AS price
  FROM q WHERE currency = 'usd' AND price > 0 GROUP BY ALL
),
r AS (
  SELECT a.coin, a.hour, ln(a.price / b.price) AS ret FROM h a JOIN h b ON b.coin = a.coin AND b.hour = a.hour - INTERVAL 1 HOUR
),
pr AS (
  SELECT x.coin AS coin_a, y.coin AS coin_b, x.ret AS ra, y.ret AS rb
  FROM r x JOIN r y ON x.hour = y.hour AND x.coin < y.coin
)
SELECT coin_a, coin_b, count(*) AS n,
  CASE WHEN var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS correlation
FROM pr GROUP BY ALL HAVING count(*) >= 24
"""

# Latest quote of every coin and currency.
STREAM_LATEST_QUOTES_SQL = "WITH q AS (" + SPOT_QUOTES_SQL + r""")
SELECT coin, currency, arg_max(ts, (ts, poll_id)) AS ts, arg_max(price, (ts, poll_id)) AS price,
       arg_max(poll_id, (ts, poll_id)) AS poll_id
FROM q GROUP BY ALL
"""
