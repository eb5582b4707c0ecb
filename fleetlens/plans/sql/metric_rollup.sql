-- Gauge count, min, mean, max and exact 95th percentile per server, counter and 15 minutes.
WITH g AS (SELECT DISTINCT * FROM perf_counters WHERE counter_kind = 'gauge')
SELECT server_id, counter_name, time_bucket(INTERVAL '15 minutes', ts) AS bucket_start,
  count(counter_value) AS sample_count, min(counter_value) AS min_value, max(counter_value) AS max_value,
  avg(counter_value) AS mean_value, quantile_cont(counter_value, 0.95) AS p95
FROM g GROUP BY 1, 2, 3
