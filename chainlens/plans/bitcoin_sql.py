"""Reference SQL (DuckDB dialect) for the Bitcoin queries, over the landed
`btc_recent_responses`, `btc_tx_responses` and `spot_responses` views.
The validation rules are spelled out with JSON type tests.
"""

_INT = "('UBIGINT', 'BIGINT')"

# Valid list responses exploded to entries (response_id, fetched_at, pos, txid, fee, vsize, value).
_ENTRIES = r"""
lr AS (
  SELECT response_id, fetched_at,
         CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS b
  FROM btc_recent_responses
),
la AS (SELECT response_id, fetched_at, b FROM lr WHERE b IS NOT NULL AND json_type(b) = 'ARRAY'),
lv AS (
  SELECT response_id, fetched_at, b FROM la
  WHERE coalesce(list_bool_and(list_transform(json_extract(b, '$[*]'), lambda e:
      json_type(e) = 'OBJECT' AND json_type(e, '$.txid') = 'VARCHAR'
      AND json_type(e, '$.fee') IN ('UBIGINT', 'BIGINT') AND json_type(e, '$.vsize') IN ('UBIGINT', 'BIGINT')
      AND json_type(e, '$.value') IN ('UBIGINT', 'BIGINT'))), TRUE)
),
entries AS (
  SELECT response_id, fetched_at, CAST(pos - 1 AS INTEGER) AS pos,
         json_extract_string(e, '$.txid') AS txid, CAST(json_extract(e, '$.fee') AS BIGINT) AS fee,
         CAST(json_extract(e, '$.vsize') AS BIGINT) AS vsize, CAST(json_extract(e, '$.value') AS BIGINT) AS value
  FROM (SELECT response_id, fetched_at, unnest(json_extract(b, '$[*]')) AS e,
               generate_subscripts(json_extract(b, '$[*]'), 1) AS pos FROM lv)
)
"""

# The latest valid detail per body txid: `latest(txid, response_id, fetched_at, b)`.
_LATEST = r"""
dr AS (
  SELECT response_id, any_value(fetched_at) AS fetched_at,
         CASE WHEN any_value(status_code) = 200 AND json_valid(any_value(body)) THEN any_value(body) END AS b
  FROM btc_tx_responses GROUP BY response_id
),
dobj AS (SELECT * FROM dr WHERE b IS NOT NULL AND json_type(b) = 'OBJECT'),
dv AS (
  SELECT * FROM dobj
  WHERE json_type(b, '$.txid') = 'VARCHAR'
    AND json_type(b, '$.version') IN ('UBIGINT', 'BIGINT') AND json_type(b, '$.locktime') IN ('UBIGINT', 'BIGINT')
    AND json_type(b, '$.size') IN ('UBIGINT', 'BIGINT') AND json_type(b, '$.weight') IN ('UBIGINT', 'BIGINT')
    AND json_type(b, '$.fee') IN ('UBIGINT', 'BIGINT')
    AND json_type(b, '$.vin') = 'ARRAY' AND json_type(b, '$.vout') = 'ARRAY'
    AND coalesce(list_bool_and(list_transform(json_extract(b, '$.vin[*]'), lambda i:
          json_type(i) = 'OBJECT' AND json_type(i, '$.txid') = 'VARCHAR'
          AND json_type(i, '$.vout') IN ('UBIGINT', 'BIGINT') AND json_type(i, '$.sequence') IN ('UBIGINT', 'BIGINT')
          AND json_type(i, '$.scriptsig') = 'VARCHAR' AND json_type(i, '$.scriptsig_asm') = 'VARCHAR'
          AND json_type(i, '$.is_coinbase') = 'BOOLEAN'
          AND (coalesce(json_type(i, '$.witness'), 'NULL') = 'NULL'
               OR (json_type(i, '$.witness') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
                     json_extract(i, '$.witness[*]'), lambda w: json_type(w) = 'VARCHAR')), TRUE)))
          AND json_type(i, '$.prevout') = 'OBJECT'
          AND json_type(i, '$.prevout.value') IN ('UBIGINT', 'BIGINT')
          AND json_type(i, '$.prevout.scriptpubkey') = 'VARCHAR'
          AND json_type(i, '$.prevout.scriptpubkey_asm') = 'VARCHAR'
          AND json_type(i, '$.prevout.scriptpubkey_type') = 'VARCHAR'
          AND coalesce(json_type(i, '$.prevout.scriptpubkey_address'), 'NULL') IN ('NULL', 'VARCHAR'))), TRUE)
    AND coalesce(list_bool_and(list_transform(json_extract(b, '$.vout[*]'), lambda o:
          json_type(o) = 'OBJECT' AND json_type(o, '$.value') IN ('UBIGINT', 'BIGINT')
          AND json_type(o, '$.scriptpubkey') = 'VARCHAR' AND json_type(o, '$.scriptpubkey_asm') = 'VARCHAR'
          AND json_type(o, '$.scriptpubkey_type') = 'VARCHAR'
          AND coalesce(json_type(o, '$.scriptpubkey_address'), 'NULL') IN ('NULL', 'VARCHAR'))), TRUE)
    AND json_type(b, '$.status') = 'OBJECT' AND json_type(b, '$.status.confirmed') = 'BOOLEAN'
    AND coalesce(json_type(b, '$.status.block_height'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
    AND coalesce(json_type(b, '$.status.block_time'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
    AND coalesce(json_type(b, '$.status.block_hash'), 'NULL') IN ('NULL', 'VARCHAR')
),
latest AS (
  SELECT json_extract_string(b, '$.txid') AS txid, response_id, fetched_at, b FROM dv
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(b, '$.txid') ORDER BY fetched_at DESC, response_id DESC) = 1
)
"""

# Listed entries with their transaction's latest valid detail.
BTC_MEMPOOL_TRANSACTIONS_SQL = "WITH " + _ENTRIES + "," + _LATEST + r"""
SELECT e.response_id, e.pos, e.txid, e.vsize,
  CAST(json_extract(l.b, '$.fee') AS BIGINT) AS fee, CAST(json_extract(l.b, '$.version') AS BIGINT) AS version,
  CAST(json_extract(l.b, '$.locktime') AS BIGINT) AS locktime, CAST(json_extract(l.b, '$.size') AS BIGINT) AS size,
  CAST(json_extract(l.b, '$.weight') AS BIGINT) AS weight,
  CAST(json_array_length(l.b, '$.vin') AS INTEGER) AS n_inputs,
  CAST(json_array_length(l.b, '$.vout') AS INTEGER) AS n_outputs,
  CAST(coalesce(list_sum(list_transform(json_extract(l.b, '$.vout[*]'), lambda o: CAST(json_extract(o, '$.value') AS BIGINT))), 0) AS BIGINT) AS output_value,
  CAST(json_extract(l.b, '$.status.confirmed') AS BOOLEAN) AS confirmed,
  CAST(json_extract(l.b, '$.status.block_height') AS BIGINT) AS block_height,
  to_timestamp(CAST(json_extract(l.b, '$.status.block_time') AS BIGINT)) AS block_time
FROM entries e JOIN latest l ON l.txid = e.txid
"""

# Inputs of each latest valid detail.
BTC_TX_INPUTS_SQL = "WITH " + _LATEST + r"""
SELECT txid, CAST(pos - 1 AS INTEGER) AS pos, json_extract_string(i, '$.txid') AS prev_txid,
  CAST(json_extract(i, '$.vout') AS BIGINT) AS prev_vout, CAST(json_extract(i, '$.prevout.value') AS BIGINT) AS value,
  json_extract_string(i, '$.prevout.scriptpubkey_address') AS address,
  json_extract_string(i, '$.prevout.scriptpubkey_type') AS script_type,
  CAST(json_extract(i, '$.is_coinbase') AS BOOLEAN) AS is_coinbase, CAST(json_extract(i, '$.sequence') AS BIGINT) AS sequence,
  CAST(CASE WHEN json_type(i, '$.witness') = 'ARRAY' THEN json_array_length(i, '$.witness') ELSE 0 END AS INTEGER) AS n_witness
FROM (SELECT txid, unnest(json_extract(b, '$.vin[*]')) AS i, generate_subscripts(json_extract(b, '$.vin[*]'), 1) AS pos FROM latest)
"""

_OUTPUTS = r"""
outs AS (
  SELECT txid, fetched_at, CAST(pos - 1 AS INTEGER) AS pos, CAST(json_extract(o, '$.value') AS BIGINT) AS value,
    json_extract_string(o, '$.scriptpubkey_type') AS script_type,
    json_extract_string(o, '$.scriptpubkey_address') AS address, confirmed
  FROM (SELECT txid, fetched_at, CAST(json_extract(b, '$.status.confirmed') AS BOOLEAN) AS confirmed,
               unnest(json_extract(b, '$.vout[*]')) AS o, generate_subscripts(json_extract(b, '$.vout[*]'), 1) AS pos
        FROM latest)
)
"""

# Outputs of each latest valid detail.
BTC_TX_OUTPUTS_SQL = "WITH " + _LATEST + "," + _OUTPUTS + r"""
SELECT txid, pos, value, script_type, address, confirmed FROM outs
"""

# Daily outputs per script type.
BTC_OUTPUT_TYPE_MIX_SQL = "WITH " + _LATEST + "," + _OUTPUTS + r"""
SELECT CAST(fetched_at AS DATE) AS day, script_type, count(*) AS n_outputs, count(DISTINCT txid) AS n_tx,
       CAST(sum(value) AS BIGINT) AS total_value
FROM outs GROUP BY ALL
"""

# The 20 addresses receiving the most value.
BTC_TOP_RECEIVERS_SQL = "WITH " + _LATEST + "," + _OUTPUTS + r""",
per AS (
  SELECT address, CAST(sum(value) AS BIGINT) AS total_value, count(*) AS n_outputs, count(DISTINCT txid) AS n_tx
  FROM outs WHERE address IS NOT NULL GROUP BY address
)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, address) AS INTEGER) AS rank, address, total_value, n_outputs, n_tx
FROM per ORDER BY total_value DESC, address LIMIT 20
"""

# First listing to block time of confirmed transactions.
BTC_CONFIRMATION_LATENCY_SQL = "WITH " + _ENTRIES + "," + _LATEST.replace(
    "latest AS (", "latest_all AS ("
) + r""",
conf AS (
  SELECT json_extract_string(b, '$.txid') AS txid,
         CAST(json_extract(b, '$.status.block_time') AS BIGINT) AS bt,
         CAST(json_extract(b, '$.status.block_height') AS BIGINT) AS block_height
  FROM dv
  WHERE CAST(json_extract(b, '$.status.confirmed') AS BOOLEAN) AND json_type(b, '$.status.block_time') IN ('UBIGINT', 'BIGINT')
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(b, '$.txid') ORDER BY fetched_at DESC, response_id DESC) = 1
),
first AS (SELECT txid, min(fetched_at) AS first_listed FROM entries GROUP BY txid)
SELECT f.txid, f.first_listed, to_timestamp(c.bt) AS block_time, c.block_height,
       (c.bt * 1000000 - epoch_us(f.first_listed)) / 1e6 AS latency_seconds
FROM first f JOIN conf c ON c.txid = f.txid
"""

# Every listed entry valued at the latest Bitcoin spot price at or before the list's fetch time.
BTC_TX_VALUE_USD_SQL = "WITH " + _ENTRIES + r""",
sp AS (
  SELECT poll_id, fetched_at, CAST(json_extract(body, '$.bitcoin.usd') AS DOUBLE) AS price
  FROM (SELECT poll_id, fetched_at, CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS body FROM spot_responses)
  WHERE body IS NOT NULL AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.bitcoin.usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
),
resp AS (SELECT DISTINCT response_id, fetched_at FROM entries),
pr AS (
  SELECT r.response_id, sp.price,
         row_number() OVER (PARTITION BY r.response_id ORDER BY sp.fetched_at DESC, sp.poll_id DESC) AS rn
  FROM resp r JOIN sp ON sp.fetched_at <= r.fetched_at
)
SELECT e.response_id, e.pos, e.txid, pr.price, e.value / 1e8 * pr.price AS value_usd, e.fee / 1e8 * pr.price AS fee_usd,
       CASE WHEN e.vsize <> 0 THEN CAST(e.fee AS DOUBLE) / e.vsize END AS fee_rate
FROM entries e LEFT JOIN pr ON pr.response_id = e.response_id AND pr.rn = 1
"""


# Rejected list and detail responses with the first failing check.
BTC_TX_VALIDATION_SQL = r"""
WITH l AS (
  SELECT response_id, fetched_at, status_code,
    CASE WHEN status_code <> 200 THEN 'http_status'
         WHEN NOT json_valid(body) THEN 'malformed_json' END AS r0,
    CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS b
  FROM btc_recent_responses
),
lr AS (
  SELECT response_id, fetched_at, status_code, coalesce(r0,
    CASE WHEN json_type(b) <> 'ARRAY' THEN 'not_an_array'
         WHEN NOT coalesce(list_bool_and(list_transform(json_extract(b, '$[*]'), lambda e:
              json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.txid'), '') = 'VARCHAR'
              AND coalesce(json_type(e, '$.fee'), '') IN ('UBIGINT', 'BIGINT')
              AND coalesce(json_type(e, '$.vsize'), '') IN ('UBIGINT', 'BIGINT')
              AND coalesce(json_type(e, '$.value'), '') IN ('UBIGINT', 'BIGINT'))), TRUE) THEN 'bad_element' END) AS reason
  FROM l
),
d AS (
  SELECT response_id, fetched_at, status_code,
    CASE WHEN status_code <> 200 THEN 'http_status'
         WHEN NOT json_valid(body) THEN 'malformed_json' END AS r0,
    CASE WHEN status_code = 200 AND json_valid(body) THEN body END AS b
  FROM btc_tx_responses
),
dr AS (
  SELECT response_id, fetched_at, status_code, coalesce(r0,
    CASE WHEN json_type(b) <> 'OBJECT' THEN 'not_an_object'
      WHEN NOT (coalesce(json_type(b, '$.txid'), '') = 'VARCHAR'
        AND coalesce(json_type(b, '$.version'), '') IN ('UBIGINT', 'BIGINT') AND coalesce(json_type(b, '$.locktime'), '') IN ('UBIGINT', 'BIGINT')
        AND coalesce(json_type(b, '$.size'), '') IN ('UBIGINT', 'BIGINT') AND coalesce(json_type(b, '$.weight'), '') IN ('UBIGINT', 'BIGINT')
        AND coalesce(json_type(b, '$.fee'), '') IN ('UBIGINT', 'BIGINT')) THEN 'bad_header_field'
      WHEN NOT (coalesce(json_type(b, '$.vin'), '') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(b, '$.vin[*]'), lambda i:
          json_type(i) = 'OBJECT' AND coalesce(json_type(i, '$.txid'), '') = 'VARCHAR'
          AND coalesce(json_type(i, '$.vout'), '') IN ('UBIGINT', 'BIGINT') AND coalesce(json_type(i, '$.sequence'), '') IN ('UBIGINT', 'BIGINT')
          AND coalesce(json_type(i, '$.scriptsig'), '') = 'VARCHAR' AND coalesce(json_type(i, '$.scriptsig_asm'), '') = 'VARCHAR'
          AND coalesce(json_type(i, '$.is_coinbase'), '') = 'BOOLEAN'
          AND (coalesce(json_type(i, '$.witness'), 'NULL') = 'NULL'
               OR (json_type(i, '$.witness') = 'ARRAY' AND coalesce(list_bool_and(list_transform(
                     json_extract(i, '$.witness[*]'), lambda w: json_type(w) = 'VARCHAR')), TRUE)))
          AND coalesce(json_type(i, '$.prevout'), '') = 'OBJECT'
          AND coalesce(json_type(i, '$.prevout.value'), '') IN ('UBIGINT', 'BIGINT')
          AND coalesce(json_type(i, '$.prevout.scriptpubkey'), '') = 'VARCHAR'
          AND coalesce(json_type(i, '$.prevout.scriptpubkey_asm'), '') = 'VARCHAR'
          AND coalesce(json_type(i, '$.prevout.scriptpubkey_type'), '') = 'VARCHAR'
          AND coalesce(json_type(i, '$.prevout.scriptpubkey_address'), 'NULL') IN ('NULL', 'VARCHAR'))), TRUE)) THEN 'bad_input'
      WHEN NOT (coalesce(json_type(b, '$.vout'), '') = 'ARRAY' AND coalesce(list_bool_and(list_transform(json_extract(b, '$.vout[*]'), lambda o:
          json_type(o) = 'OBJECT' AND coalesce(json_type(o, '$.value'), '') IN ('UBIGINT', 'BIGINT')
          AND coalesce(json_type(o, '$.scriptpubkey'), '') = 'VARCHAR' AND coalesce(json_type(o, '$.scriptpubkey_asm'), '') = 'VARCHAR'
          AND coalesce(json_type(o, '$.scriptpubkey_type'), '') = 'VARCHAR'
          AND coalesce(json_type(o, '$.scriptpubkey_address'), 'NULL') IN ('NULL', 'VARCHAR'))), TRUE)) THEN 'bad_output'
      WHEN NOT (coalesce(json_type(b, '$.status'), '') = 'OBJECT' AND coalesce(json_type(b, '$.status.confirmed'), '') = 'BOOLEAN'
          AND coalesce(json_type(b, '$.status.block_height'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
          AND coalesce(json_type(b, '$.status.block_time'), 'NULL') IN ('NULL', 'UBIGINT', 'BIGINT')
          AND coalesce(json_type(b, '$.status.block_hash'), 'NULL') IN ('NULL', 'VARCHAR')) THEN 'bad_status'
    END) AS reason
  FROM d
)
SELECT 'btc_recent_responses' AS source, response_id, fetched_at, status_code, reason FROM lr WHERE reason IS NOT NULL
UNION ALL
SELECT 'btc_tx_responses', response_id, fetched_at, status_code, reason FROM dr WHERE reason IS NOT NULL
"""
