-- Correlation and slope of CPU on batch-request rate per server over 5-minute buckets.
WITH c AS (
  SELECT DISTINCT sample_id, server_id, counter_name, ts, counter_value FROM perf_counters
  WHERE counter_kind = 'cumulative' AND counter_value IS NOT NULL AND counter_name = 'batch_requests'
), l AS (
  SELECT *, counter_value - lag(counter_value) OVER w AS delta, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS el
  FROM c WINDOW w AS (PARTITION BY server_id, counter_name ORDER BY ts, sample_id)
), x AS (
  SELECT server_id, time_bucket(INTERVAL '5 minutes', ts) AS b, avg(delta / (el / 1e6)) AS x
  FROM l WHERE delta >= 0 AND el <> 0 GROUP BY 1, 2
), y AS (
  SELECT server_id, time_bucket(INTERVAL '5 minutes', ts) AS b, avg(CAST(counter_value AS DOUBLE)) AS y
  FROM (SELECT DISTINCT * FROM perf_counters) WHERE counter_name = 'cpu_percent' AND counter_value IS NOT NULL GROUP BY 1, 2
), p AS (SELECT * FROM x JOIN y USING (server_id, b))
SELECT server_id, count(*) AS pairs,
  CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS pearson,
  CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) * 1000 END AS cpu_per_1k_batches
FROM p GROUP BY 1 HAVING count(*) >= 3
