"""Reference SQL (DuckDB dialect) for the producer-health and scrape queries,
over the landed `send_log`, `op_timings` and `scrape_samples` views.
"""

_SENDS = r"""
s AS (
  SELECT run_id, seq, any_value(instance) AS instance, any_value(ts) AS ts, any_value(outcome) AS outcome
  FROM send_log GROUP BY run_id, seq
)
"""

# Daily send outcomes per instance.
DELIVERY_ERROR_RATE_DAILY_SQL = "WITH " + _SENDS + r"""
SELECT instance, CAST(ts AS DATE) AS day, count(*) AS attempts,
  count(*) FILTER (WHERE outcome = 'ok') AS n_ok,
  count(*) FILTER (WHERE outcome = 'async_error') AS n_async_error,
  count(*) FILTER (WHERE outcome = 'sync_error') AS n_sync_error,
  (count(*) FILTER (WHERE outcome = 'async_error') + count(*) FILTER (WHERE outcome = 'sync_error')) / count(*) AS error_rate
FROM s GROUP BY ALL
"""

# Per run: first and last send, attempts, and reported uptime.
RUN_UPTIME_SQL = "WITH " + _SENDS + r""",
a AS (SELECT instance, run_id, min(ts) AS first_send, max(ts) AS last_send, count(*) AS attempts FROM s GROUP BY ALL),
u AS (SELECT instance, run_id, sum(seconds) AS up_seconds
      FROM (SELECT DISTINCT * FROM op_timings WHERE metric = 'up_time_seconds') GROUP BY ALL),
k AS (SELECT instance, run_id FROM a UNION SELECT DISTINCT instance, run_id FROM op_timings)
SELECT k.instance, k.run_id, a.first_send, a.last_send, coalesce(a.attempts, 0) AS attempts,
       u.up_seconds, u.up_seconds IS NOT NULL AS ended_cleanly
FROM k LEFT JOIN a USING (instance, run_id) LEFT JOIN u USING (instance, run_id)
"""

# Running sent and failed totals per run at each minute between its first and last send.
COUNTER_SERIES_SQL = "WITH " + _SENDS + r""",
b AS (SELECT instance, run_id, time_bucket(INTERVAL 1 MINUTE, ts) AS m, outcome FROM s),
span AS (SELECT instance, run_id, min(m) AS lo, max(m) AS hi FROM b GROUP BY ALL),
grid AS (SELECT instance, run_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS ts FROM span)
SELECT g.instance, g.run_id, g.ts,
  (SELECT count(*) FROM b WHERE b.run_id = g.run_id AND b.instance = g.instance AND b.m <= g.ts AND b.outcome = 'ok') AS messages_sent_total,
  (SELECT count(*) FROM b WHERE b.run_id = g.run_id AND b.instance = g.instance AND b.m <= g.ts AND b.outcome = 'async_error') AS errors_sending_total
FROM grid g
"""

# Daily availability and mean scrape duration per target.
SCRAPE_TARGET_AVAILABILITY_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM scrape_samples)
SELECT job, instance, CAST(ts AS DATE) AS day,
  count(*) FILTER (WHERE metric = 'up') AS n_scrapes,
  count(*) FILTER (WHERE metric = 'up' AND value = 1) AS n_up,
  (count(*) FILTER (WHERE metric = 'up' AND value = 1)) / (count(*) FILTER (WHERE metric = 'up')) AS availability,
  avg(value) FILTER (WHERE metric = 'scrape_duration_seconds') AS mean_duration
FROM d GROUP BY ALL HAVING count(*) FILTER (WHERE metric = 'up') > 0
"""

# Consecutive 'up' scrape instants more than 5 minutes apart.
SCRAPE_GAPS_SQL = r"""
WITH d AS (SELECT DISTINCT job, instance, ts FROM scrape_samples WHERE metric = 'up'),
p AS (SELECT job, instance, lag(ts) OVER (PARTITION BY job, instance ORDER BY ts) AS gap_start, ts AS gap_end FROM d)
SELECT job, instance, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 300 * 1000000
"""

# Stretches of two or more consecutive down scrapes per target, with the recovering scrape.
TARGET_DOWN_ALERTS_SQL = r"""
WITH d AS (SELECT DISTINCT job, instance, ts, value FROM scrape_samples WHERE metric = 'up'),
o AS (
  SELECT *, row_number() OVER (PARTITION BY job, instance ORDER BY ts) AS rn,
         row_number() OVER (PARTITION BY job, instance, value = 0 ORDER BY ts) AS rv
  FROM d
),
runs AS (
  SELECT job, instance, min(ts) AS down_from, max(ts) AS down_to, count(*) AS n_samples
  FROM o WHERE value = 0 GROUP BY job, instance, rn - rv HAVING count(*) >= 2
)
SELECT r.job, r.instance, r.down_from, r.down_to, r.n_samples,
  (SELECT min(ts) FROM d WHERE d.job = r.job AND d.instance = r.instance AND d.ts > r.down_to AND d.value = 1) AS recovered_at
FROM runs r
"""

# Scraped series on the one-minute grid with a 5-minute lookback.
METRIC_STEP_SERIES_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM scrape_samples),
b AS (SELECT time_bucket(INTERVAL 1 MINUTE, min(ts)) AS lo, time_bucket(INTERVAL 1 MINUTE, max(ts)) AS hi FROM d),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS ts FROM b),
series AS (SELECT DISTINCT job, instance, metric FROM d),
c AS (
  SELECT s.job, s.instance, s.metric, g.ts, d.value,
         row_number() OVER (PARTITION BY s.job, s.instance, s.metric, g.ts ORDER BY d.ts DESC, d.value DESC) AS rn
  FROM grid g JOIN d ON d.ts <= g.ts AND d.ts > g.ts - INTERVAL 5 MINUTE
  JOIN series s ON s.job = d.job AND s.instance = d.instance AND s.metric = d.metric
)
SELECT job, instance, metric, ts, value FROM c WHERE rn = 1
"""

# Health dashboard series over the 30 minutes up to the last scrape minute.
HEALTH_REPORT_SQL = "WITH " + _SENDS + r""",
e AS (SELECT time_bucket(INTERVAL 1 MINUTE, max(ts)) AS e FROM scrape_samples),
grid AS (SELECT unnest(generate_series(e.e - INTERVAL 30 MINUTE, e.e, INTERVAL 1 MINUTE)) AS ts FROM e),
runs AS (SELECT instance, run_id, min(ts) AS start FROM s GROUP BY ALL),
cur AS (
  SELECT g.ts, r.instance, r.run_id,
         row_number() OVER (PARTITION BY g.ts, r.instance ORDER BY r.start DESC, r.run_id DESC) AS rn
  FROM grid g JOIN runs r ON r.start <= g.ts
),
cnt AS (
  SELECT c.ts, c.instance,
    (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.instance = c.instance AND s.ts <= c.ts AND s.outcome = 'ok') AS ok,
    (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.instance = c.instance AND s.ts <= c.ts AND s.outcome = 'async_error') AS err
  FROM cur c WHERE rn = 1
),
d AS (SELECT DISTINCT * FROM scrape_samples WHERE metric = 'scrape_duration_seconds'),
dur AS (
  SELECT g.ts, d.job, d.instance, d.metric, d.value,
         row_number() OVER (PARTITION BY g.ts, d.job, d.instance ORDER BY d.ts DESC, d.value DESC) AS rn
  FROM grid g JOIN d ON d.ts <= g.ts AND d.ts > g.ts - INTERVAL 5 MINUTE
)
SELECT ts, 'crypto_producer' AS job, instance, 'messages_sent_total' AS metric, CAST(ok AS DOUBLE) AS value FROM cnt
UNION ALL
SELECT ts, 'crypto_producer', instance, 'errors_sending_total', CAST(err AS DOUBLE) FROM cnt
UNION ALL
SELECT ts, job, instance, metric, value FROM dur WHERE rn = 1
"""

# Current counters and summaries of every producer run.
STREAM_DELIVERY_COUNTS_SQL = "WITH " + _SENDS + r""",
t AS (SELECT DISTINCT * FROM op_timings)
SELECT instance, run_id, 'messages_sent_total' AS metric, CAST(count(*) FILTER (WHERE outcome = 'ok') AS DOUBLE) AS value FROM s GROUP BY ALL
UNION ALL
SELECT instance, run_id, 'errors_sending_total', CAST(count(*) FILTER (WHERE outcome = 'async_error') AS DOUBLE) FROM s GROUP BY ALL
UNION ALL
SELECT instance, run_id, metric || '_count', CAST(count(*) AS DOUBLE) FROM t GROUP BY ALL
UNION ALL
SELECT instance, run_id, metric || '_sum', sum(seconds) FROM t GROUP BY ALL
"""

# Acknowledged and failed sends of every run.
DELIVERY_COUNTS_SQL = "WITH " + _SENDS + r"""
SELECT instance, run_id, count(*) FILTER (WHERE outcome = 'ok') AS messages_sent_total,
       count(*) FILTER (WHERE outcome = 'async_error') AS errors_sending_total
FROM s GROUP BY ALL
"""

# Count and sum of every elapsed-time summary per run.
DURATION_SUMMARIES_SQL = r"""
SELECT instance, run_id, metric, count(*) AS count, sum(seconds) AS sum
FROM (SELECT DISTINCT * FROM op_timings) GROUP BY ALL
"""
