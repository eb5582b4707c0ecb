-- Gauge samples more than 4 standard deviations from their previous 288 samples.
WITH g AS (SELECT DISTINCT * FROM perf_counters WHERE counter_kind = 'gauge' AND counter_value IS NOT NULL),
w AS (
  SELECT *, count(counter_value) OVER win AS n, avg(counter_value) OVER win AS baseline_mean,
    stddev_pop(counter_value) OVER win AS baseline_std
  FROM g WINDOW win AS (PARTITION BY server_id, counter_name ORDER BY ts, sample_id ROWS BETWEEN 288 PRECEDING AND 1 PRECEDING)
)
SELECT sample_id, server_id, counter_name, ts, counter_value, baseline_mean, baseline_std,
  (counter_value - baseline_mean) / baseline_std AS zscore
FROM w WHERE n >= 30 AND baseline_std > 0 AND abs((counter_value - baseline_mean) / baseline_std) > 4
