-- Periods of more than 30 minutes without any sample from a server.
WITH t AS (SELECT DISTINCT server_id, ts FROM perf_counters),
l AS (SELECT server_id, lag(ts) OVER (PARTITION BY server_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT server_id, gap_start, gap_end,
  CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_s
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
