-- Restarts: counter resets of a server chained within 10 minutes, two counters or more.
WITH c AS (
  SELECT DISTINCT sample_id, server_id, counter_name, ts, counter_value FROM perf_counters
  WHERE counter_kind = 'cumulative' AND counter_value IS NOT NULL
), l AS (
  SELECT *, counter_value - lag(counter_value) OVER (PARTITION BY server_id, counter_name ORDER BY ts, sample_id) AS delta FROM c
), r AS (SELECT * FROM l WHERE delta < 0),
g AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY server_id ORDER BY ts, sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM (SELECT *, lag(ts) OVER (PARTITION BY server_id ORDER BY ts, sample_id) AS prev FROM r)
)
SELECT server_id, min(ts) AS first_reset, count(DISTINCT counter_name) AS counters_reset FROM g
GROUP BY server_id, grp HAVING count(DISTINCT counter_name) >= 2
