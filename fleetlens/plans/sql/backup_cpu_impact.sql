-- Mean CPU while full backups run against other times, per server.
WITH f AS (
  SELECT DISTINCT server_id, started_at, finished_at FROM (SELECT DISTINCT * FROM backups)
  WHERE backup_type = 'D' AND finished_at > started_at
), cpu AS (
  SELECT DISTINCT sample_id, server_id, ts, counter_value FROM perf_counters WHERE counter_name = 'cpu_percent' AND counter_value IS NOT NULL
), tagged AS (
  SELECT c.*, EXISTS (SELECT 1 FROM f WHERE f.server_id = c.server_id AND c.ts BETWEEN f.started_at AND f.finished_at) AS inside FROM cpu c
), g AS (
  SELECT server_id, count(*) FILTER (WHERE inside) AS inside_samples, count(*) FILTER (WHERE NOT inside) AS outside_samples,
    avg(counter_value) FILTER (WHERE inside) AS cpu_inside, avg(counter_value) FILTER (WHERE NOT inside) AS cpu_outside
  FROM tagged GROUP BY 1
)
SELECT *, cpu_inside - cpu_outside AS delta FROM g WHERE inside_samples > 0 AND outside_samples > 0
