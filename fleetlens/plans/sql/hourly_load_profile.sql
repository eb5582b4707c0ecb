-- Mean batch-request rate and mean CPU per server and hour of day.
WITH c AS (
  SELECT DISTINCT sample_id, server_id, counter_name, ts, counter_value FROM perf_counters
  WHERE counter_kind = 'cumulative' AND counter_value IS NOT NULL AND counter_name = 'batch_requests'
), l AS (
  SELECT *, counter_value - lag(counter_value) OVER w AS delta, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS el
  FROM c WINDOW w AS (PARTITION BY server_id, counter_name ORDER BY ts, sample_id)
), r AS (
  SELECT server_id, hour(ts) AS hour, delta / (el / 1e6) AS rate, NULL::DOUBLE AS cpu FROM l WHERE delta >= 0 AND el <> 0
), cpu AS (
  SELECT server_id, hour(ts) AS hour, NULL::DOUBLE AS rate, CAST(counter_value AS DOUBLE) AS cpu
  FROM (SELECT DISTINCT * FROM perf_counters) WHERE counter_name = 'cpu_percent' AND counter_value IS NOT NULL
)
SELECT server_id, CAST(hour AS INTEGER) AS hour, avg(rate) AS mean_batch_rate, count(rate) AS rate_samples,
  avg(cpu) AS mean_cpu, count(cpu) AS cpu_samples
FROM (SELECT * FROM r UNION ALL SELECT * FROM cpu) GROUP BY 1, 2
