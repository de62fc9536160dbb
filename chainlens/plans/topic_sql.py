"""Reference SQL (DuckDB dialect) for the price-topic queries, over the landed
`price_messages` table registered as a view.  The tests compare the Spark
plans with these on the same tables.
"""

# Distinct records with their value text and the four prices as 32-bit floats (NULL unless a JSON number).
_DECODED = r"""
d AS (
  SELECT "partition", "offset", any_value("timestamp") AS ts, any_value(value) AS value
  FROM price_messages GROUP BY topic, "partition", "offset"
),
s AS (
  SELECT "partition", "offset", ts,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM d
),
o AS (SELECT *, CASE WHEN j IS NOT NULL THEN json_type(j) END = 'OBJECT' AS is_obj FROM s),
p AS (
  SELECT "partition", "offset", ts,
    CASE WHEN is_obj AND json_type(j, '$.bitcoin.usd') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.bitcoin.usd') AS FLOAT) END AS bu,
    CASE WHEN is_obj AND json_type(j, '$.bitcoin.usd_yesterday') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.bitcoin.usd_yesterday') AS FLOAT) END AS bb,
    CASE WHEN is_obj AND json_type(j, '$.ethereum.usd') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.ethereum.usd') AS FLOAT) END AS eu,
    CASE WHEN is_obj AND json_type(j, '$.ethereum.usd_yesterday') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.ethereum.usd_yesterday') AS FLOAT) END AS eb
  FROM o
),
i AS (
  SELECT "partition", "offset", ts AS "timestamp",
    bu - bb AS btc_diff,
    CASE WHEN bb <> 0 THEN CAST(bu AS DOUBLE) / CAST(bb AS DOUBLE) - 1 END AS btc_performance,
    CASE WHEN bb <> 0 THEN pow(CAST(bu AS DOUBLE) / CAST(bb AS DOUBLE), 1.0 / 24) - 1 END AS btc_growth,
    eu - eb AS eth_diff,
    CASE WHEN eb <> 0 THEN CAST(eu AS DOUBLE) / CAST(eb AS DOUBLE) - 1 END AS eth_performance,
    CASE WHEN eb <> 0 THEN pow(CAST(eu AS DOUBLE) / CAST(eb AS DOUBLE), 1.0 / 24) - 1 END AS eth_growth
  FROM p
),
ind AS (
  SELECT * FROM i
  WHERE coalesce(btc_diff, btc_performance, btc_growth, eth_diff, eth_performance, eth_growth) IS NOT NULL
)
"""

# Indicator rows of every distinct record that yields at least one indicator.
STREAM_INDICATORS_SQL = "WITH " + _DECODED + r"""
SELECT "partition", "offset", "timestamp", btc_diff, btc_performance, btc_growth,
       eth_diff, eth_performance, eth_growth FROM ind
"""

# The same rows with their UTC day, as the backfill writes them.
INDICATOR_BACKFILL_SQL = "WITH " + _DECODED + r"""
SELECT "partition", "offset", "timestamp", CAST("timestamp" AS DATE) AS day, btc_diff, btc_performance,
       btc_growth, eth_diff, eth_performance, eth_growth FROM ind
"""

# Gauge values after each indicator message: its own fields, missing ones as 0.
GAUGE_UPDATES_SQL = "WITH " + _DECODED + r"""
SELECT "partition", "offset", "timestamp",
  coalesce(CAST(btc_diff AS DOUBLE), 0) AS btc_diff, coalesce(btc_performance, 0) AS btc_performance,
  coalesce(btc_growth, 0) AS btc_growth, coalesce(CAST(eth_diff AS DOUBLE), 0) AS eth_diff,
  coalesce(eth_performance, 0) AS eth_performance, coalesce(eth_growth, 0) AS eth_growth
FROM ind
"""

# The six gauges after the last indicator message in (timestamp, partition, offset) order.
STREAM_GAUGES_SQL = "WITH " + _DECODED + r""",
g AS (
  SELECT coalesce(CAST(btc_diff AS DOUBLE), 0) AS btc_diff, coalesce(btc_performance, 0) AS btc_performance,
    coalesce(btc_growth, 0) AS btc_growth, coalesce(CAST(eth_diff AS DOUBLE), 0) AS eth_diff,
    coalesce(eth_performance, 0) AS eth_performance, coalesce(eth_growth, 0) AS eth_growth
  FROM ind ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC LIMIT 1
),
names(metric) AS (VALUES ('btc_diff'), ('btc_performance'), ('btc_growth'), ('eth_diff'), ('eth_performance'), ('eth_growth'))
SELECT n.metric, coalesce(CASE n.metric WHEN 'btc_diff' THEN g.btc_diff WHEN 'btc_performance' THEN g.btc_performance
  WHEN 'btc_growth' THEN g.btc_growth WHEN 'eth_diff' THEN g.eth_diff WHEN 'eth_performance' THEN g.eth_performance
  ELSE g.eth_growth END, 0) AS value
FROM names n LEFT JOIN g ON TRUE
"""

# Gauges sampled each minute over the 30 minutes up to the last record minute.
MARKET_REPORT_SQL = "WITH " + _DECODED + r""",
e AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(ts)) AS e FROM d),
grid AS (SELECT unnest(generate_series(e.e - INTERVAL 30 MINUTE, e.e, INTERVAL 1 MINUTE)) AS ts FROM e),
pick AS (
  SELECT grid.ts, ind.*, row_number() OVER (PARTITION BY grid.ts ORDER BY ind."timestamp" DESC, ind."partition" DESC, ind."offset" DESC) AS rn
  FROM grid JOIN ind ON ind."timestamp" <= grid.ts
)
SELECT grid.ts,
  coalesce(CAST(p.btc_diff AS DOUBLE), 0) AS btc_diff, coalesce(p.btc_performance, 0) AS btc_performance,
  coalesce(p.btc_growth, 0) AS btc_growth, coalesce(CAST(p.eth_diff AS DOUBLE), 0) AS eth_diff,
  coalesce(p.eth_performance, 0) AS eth_performance, coalesce(p.eth_growth, 0) AS eth_growth
FROM grid LEFT JOIN pick p ON p.ts = grid.ts AND p.rn = 1
"""

# Daily count of distinct records per parse outcome.
PRICE_MESSAGE_QUALITY_SQL = r"""
WITH d AS (
  SELECT any_value("timestamp") AS ts, any_value(value) AS value
  FROM price_messages GROUP BY topic, "partition", "offset"
),
s AS (SELECT ts, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j FROM d),
o AS (SELECT ts, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN j END AS j FROM s),
c AS (
  SELECT ts, CASE
    WHEN j IS NULL THEN 'malformed'
    WHEN json_array_length(json_keys(j)) = 0 THEN 'empty'
    WHEN coalesce(json_type(j, '$.bitcoin'), '') <> 'OBJECT' OR coalesce(json_type(j, '$.ethereum'), '') <> 'OBJECT' THEN 'missing_coin'
    WHEN coalesce(json_type(j, '$.bitcoin.usd'), '') NOT IN ('UBIGINT','BIGINT','DOUBLE')
      OR coalesce(json_type(j, '$.bitcoin.usd_yesterday'), '') NOT IN ('UBIGINT','BIGINT','DOUBLE')
      OR coalesce(json_type(j, '$.ethereum.usd'), '') NOT IN ('UBIGINT','BIGINT','DOUBLE')
      OR coalesce(json_type(j, '$.ethereum.usd_yesterday'), '') NOT IN ('UBIGINT','BIGINT','DOUBLE') THEN 'missing_field'
    WHEN CAST(json_extract(j, '$.bitcoin.usd_yesterday') AS DOUBLE) = 0
      OR CAST(json_extract(j, '$.ethereum.usd_yesterday') AS DOUBLE) = 0 THEN 'zero_baseline'
    ELSE 'complete' END AS class
  FROM o
)
SELECT CAST(ts AS DATE) AS day, class, count(*) AS n FROM c GROUP BY ALL
"""

# Records stamped earlier than the latest timestamp among lower offsets of the same partition.
LATE_PRICE_MESSAGES_SQL = r"""
WITH d AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts
  FROM price_messages GROUP BY topic, "partition", "offset"
),
m AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM d
)
SELECT "partition", "offset", ts AS "timestamp", prior_max,
       (epoch_us(prior_max) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM m WHERE ts < prior_max
"""

# Distinct records with the four prices read as 32-bit floats (NULL unless a JSON number).
_PRICES = r"""
d AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS ts, any_value("timestampType") AS tt, any_value(value) AS value
  FROM price_messages GROUP BY topic, "partition", "offset"
),
s AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j FROM d),
o AS (SELECT *, CASE WHEN j IS NOT NULL THEN json_type(j) END = 'OBJECT' AS is_obj FROM s),
p AS (
  SELECT topic, "partition", "offset", ts, tt,
    CASE WHEN is_obj AND json_type(j, '$.bitcoin.usd') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.bitcoin.usd') AS FLOAT) END AS bu,
    CASE WHEN is_obj AND json_type(j, '$.bitcoin.usd_yesterday') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.bitcoin.usd_yesterday') AS FLOAT) END AS bb,
    CASE WHEN is_obj AND json_type(j, '$.ethereum.usd') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.ethereum.usd') AS FLOAT) END AS eu,
    CASE WHEN is_obj AND json_type(j, '$.ethereum.usd_yesterday') IN ('UBIGINT','BIGINT','DOUBLE') THEN CAST(json_extract(j, '$.ethereum.usd_yesterday') AS FLOAT) END AS eb
  FROM o
)
"""

# Every distinct record with its four prices.
DECODE_PRICES_SQL = "WITH " + _PRICES + r"""
SELECT topic, "partition", "offset", ts AS "timestamp", tt AS "timestampType",
       bu AS bitcoin_usd, bb AS bitcoin_usd_yesterday, eu AS ethereum_usd, eb AS ethereum_usd_yesterday
FROM p
"""

# The same prices, one row per record and coin.
FLATTEN_PRICES_SQL = "WITH " + _PRICES + r"""
SELECT topic, "partition", "offset", ts AS "timestamp", tt AS "timestampType", 'bitcoin' AS coin, bu AS price, bb AS price_yesterday FROM p
UNION ALL
SELECT topic, "partition", "offset", ts, tt, 'ethereum', eu, eb FROM p
"""

# total_usd of each one-minute micro-batch: summed current prices (32-bit floats, NULL as 0).
BATCH_TOTAL_USD_SQL = "WITH " + _PRICES + r"""
SELECT time_bucket(INTERVAL 1 MINUTE, ts) + INTERVAL 1 MINUTE AS ts,
       coalesce(sum(coalesce(bu, CAST(0 AS FLOAT)) + coalesce(eu, CAST(0 AS FLOAT))), 0) AS total_usd
FROM p GROUP BY 1
"""
