"""Reference SQL (DuckDB dialect) for the collector-health query."""

# Daily landed responses per source and HTTP status, one per id.
COLLECTOR_ERROR_COUNTS_SQL = r"""
WITH u AS (
  SELECT 'spot_responses' AS source, poll_id AS id, any_value(fetched_at) AS fetched_at, any_value(status_code) AS status_code FROM spot_responses GROUP BY poll_id
  UNION ALL SELECT 'history_responses', response_id, any_value(fetched_at), any_value(status_code) FROM history_responses GROUP BY response_id
  UNION ALL SELECT 'btc_recent_responses', response_id, any_value(fetched_at), any_value(status_code) FROM btc_recent_responses GROUP BY response_id
  UNION ALL SELECT 'btc_tx_responses', response_id, any_value(fetched_at), any_value(status_code) FROM btc_tx_responses GROUP BY response_id
  UNION ALL SELECT 'eth_tx_pages', page_id, any_value(fetched_at), any_value(status_code) FROM eth_tx_pages GROUP BY page_id
)
SELECT source, CAST(fetched_at AS DATE) AS day, status_code, count(*) AS n FROM u GROUP BY ALL
"""

# Landed responses and frames whose body can't be used, with the first reason that applies.
COLLECTOR_REJECTS_SQL = r"""
WITH u AS (
  SELECT 'spot_responses' AS source, poll_id AS id, fetched_at AS ts, status_code, body, 'OBJECT' AS wanted FROM spot_responses
  UNION ALL SELECT 'history_responses', response_id, fetched_at, status_code, body, 'OBJECT' FROM history_responses
  UNION ALL SELECT 'btc_recent_responses', response_id, fetched_at, status_code, body, 'ARRAY' FROM btc_recent_responses
  UNION ALL SELECT 'btc_tx_responses', response_id, fetched_at, status_code, body, 'OBJECT' FROM btc_tx_responses
  UNION ALL SELECT 'mempool_frames', frame_id, received_at, 200, body, 'OBJECT' FROM mempool_frames
),
r AS (
  SELECT source, id, ts, body,
    CASE WHEN status_code IS DISTINCT FROM 200 THEN 'status'
         WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
         WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> wanted THEN 'wrong_type' END AS reason
  FROM u
)
SELECT source, id, any_value(ts) AS ts, any_value(reason) AS reason, any_value(body) AS body
FROM r WHERE reason IS NOT NULL GROUP BY source, id
"""
