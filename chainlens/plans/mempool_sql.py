"""Reference SQL (DuckDB dialect) for the mempool feed queries, over the
landed `mempool_frames` (and `spot_responses`) views.
"""

# Distinct frames whose body is a JSON object.
_OBJECTS = r"""
f AS (SELECT frame_id, any_value(received_at) AS received_at, any_value(body) AS body FROM mempool_frames GROUP BY frame_id),
v AS (SELECT frame_id, received_at, CASE WHEN json_valid(body) THEN body END AS j FROM f),
obj AS (SELECT frame_id, received_at, j FROM v WHERE j IS NOT NULL AND json_type(j) = 'OBJECT')
"""

# One row per top-level key of each object frame, with the key's value as JSON text.
MEMPOOL_FEED_FRAMES_SQL = "WITH " + _OBJECTS + r"""
SELECT frame_id, received_at, k AS key, json_extract(j, '$."' || k || '"')::VARCHAR AS payload
FROM (SELECT frame_id, received_at, j, unnest(json_keys(j)) AS k FROM obj)
"""

# One row per announced block height, from its earliest frame.
MEMPOOL_BLOCK_SERIES_SQL = "WITH " + _OBJECTS + r""",
b AS (
  SELECT frame_id, received_at, json_extract(j, '$.block') AS o FROM obj
  WHERE json_type(j, '$.block') = 'OBJECT' AND json_type(j, '$.block.height') IN ('UBIGINT', 'BIGINT')
),
t AS (
  SELECT CAST(json_extract(o, '$.height') AS BIGINT) AS height,
    CASE WHEN json_type(o, '$.id') = 'VARCHAR' THEN json_extract_string(o, '$.id') END AS block_id,
    CASE WHEN json_type(o, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN to_timestamp(CAST(json_extract(o, '$.timestamp') AS DOUBLE)) END AS block_time,
    CASE WHEN json_type(o, '$.tx_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(o, '$.tx_count') AS BIGINT) END AS tx_count,
    CASE WHEN json_type(o, '$.size') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(o, '$.size') AS BIGINT) END AS size,
    CASE WHEN json_type(o, '$.extras.medianFee') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(o, '$.extras.medianFee') AS DOUBLE) END AS median_fee,
    received_at, frame_id
  FROM b
)
SELECT height, arg_min(block_id, (received_at, frame_id)) AS block_id, arg_min(block_time, (received_at, frame_id)) AS block_time,
  arg_min(tx_count, (received_at, frame_id)) AS tx_count, arg_min(size, (received_at, frame_id)) AS size,
  arg_min(median_fee, (received_at, frame_id)) AS median_fee, min(received_at) AS first_received, count(*) AS n_frames
FROM t GROUP BY height
"""

# Last mempoolInfo report of each minute.
MEMPOOL_SIZE_SERIES_SQL = "WITH " + _OBJECTS + r""",
m AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, received_at) AS minute, received_at, frame_id,
    CASE WHEN json_type(j, '$.mempoolInfo.size') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.mempoolInfo.size') AS DOUBLE) END AS size,
    CASE WHEN json_type(j, '$.mempoolInfo.bytes') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.mempoolInfo.bytes') AS DOUBLE) END AS bytes,
    CASE WHEN json_type(j, '$.vBytesPerSecond') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.vBytesPerSecond') AS DOUBLE) END AS vbytes_per_second
  FROM obj WHERE json_type(j, '$.mempoolInfo') = 'OBJECT'
)
SELECT minute, CAST(size AS BIGINT) AS size, CAST(bytes AS BIGINT) AS bytes, vbytes_per_second
FROM m QUALIFY row_number() OVER (PARTITION BY minute ORDER BY received_at DESC, frame_id DESC) = 1
"""

# Fee statistics per 10-minute window of receive time.
MEMPOOL_FEE_WINDOWS_SQL = "WITH " + _OBJECTS + r""",
fe AS (
  SELECT received_at, CAST(json_extract(j, '$.fees.fastestFee') AS DOUBLE) AS fastest,
         CAST(json_extract(j, '$.fees.hourFee') AS DOUBLE) AS hour_fee
  FROM obj WHERE json_type(j, '$.fees') = 'OBJECT'
    AND json_type(j, '$.fees.fastestFee') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND json_type(j, '$.fees.hourFee') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, received_at) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS n, min(fastest) AS min_fastest, avg(fastest) AS avg_fastest, max(fastest) AS max_fastest,
       avg(hour_fee) AS avg_hour
FROM fe GROUP BY ALL
"""

# Frames per hour and top-level key, rejected frames under key NULL.
MEMPOOL_CHANNEL_COUNTS_SQL = r"""
WITH f AS (SELECT frame_id, any_value(received_at) AS received_at, any_value(body) AS body FROM mempool_frames GROUP BY frame_id),
v AS (SELECT frame_id, date_trunc('hour', received_at) AS hour, CASE WHEN json_valid(body) THEN body END AS j FROM f),
c AS (SELECT frame_id, hour, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN j END AS j FROM v),
k AS (
  SELECT hour, unnest(json_keys(j)) AS key FROM c WHERE j IS NOT NULL
  UNION ALL
  SELECT hour, NULL AS key FROM c WHERE j IS NULL
)
SELECT hour, key, count(*) AS n_frames FROM k GROUP BY ALL
"""

# Feed USD conversion rate against the latest spot bitcoin price at or before the frame.
CONVERSION_PRICE_GAPS_SQL = "WITH " + _OBJECTS + r""",
c AS (
  SELECT frame_id, received_at, CAST(json_extract(j, '$.conversions.USD') AS DOUBLE) AS feed_usd FROM obj
  WHERE json_type(j, '$.conversions') = 'OBJECT' AND json_type(j, '$.conversions.USD') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
),
sp AS (
  SELECT poll_id, fetched_at, CAST(json_extract(body, '$.bitcoin.usd') AS DOUBLE) AS price
  FROM (SELECT poll_id, fetched_at, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS body FROM spot_responses)
  WHERE body IS NOT NULL AND json_type(body) = 'OBJECT' AND json_type(body, '$.bitcoin.usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
),
p AS (
  SELECT c.frame_id, sp.price, row_number() OVER (PARTITION BY c.frame_id ORDER BY sp.fetched_at DESC, sp.poll_id DESC) AS rn
  FROM c JOIN sp ON sp.fetched_at <= c.received_at
)
SELECT c.frame_id, c.received_at, c.feed_usd, p.price AS spot_usd,
       CASE WHEN p.price <> 0 THEN c.feed_usd / p.price - 1 END AS gap
FROM c LEFT JOIN p ON p.frame_id = c.frame_id AND p.rn = 1
"""
