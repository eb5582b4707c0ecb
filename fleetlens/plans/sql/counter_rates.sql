-- Per-second rates of cumulative counters, allowing for resets.
WITH c AS (
  SELECT DISTINCT sample_id, server_id, counter_name, ts, counter_value FROM perf_counters
  WHERE counter_kind = 'cumulative' AND counter_value IS NOT NULL
), l AS (
  SELECT *, counter_value - lag(counter_value) OVER w AS delta,
    epoch_us(ts) - epoch_us(lag(ts) OVER w) AS elapsed_us
  FROM c WINDOW w AS (PARTITION BY server_id, counter_name ORDER BY ts, sample_id)
)
SELECT sample_id, server_id, counter_name, ts, counter_value, delta, elapsed_us, delta < 0 AS is_reset,
  CASE WHEN delta >= 0 AND elapsed_us <> 0 THEN delta / (elapsed_us / 1e6) END AS rate
FROM l
