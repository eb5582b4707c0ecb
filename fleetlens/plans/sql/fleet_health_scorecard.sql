-- One health row per active server: backups, errors, CPU, restarts and late replication jobs.
WITH pe AS ({{parse_events}}),
t AS (SELECT server_id FROM servers WHERE is_active),
latest AS (SELECT server_id, max(snapshot_at) AS snapshot_at FROM database_snapshots GROUP BY server_id),
inv AS (SELECT DISTINCT s.server_id, s.database_name FROM database_snapshots s JOIN latest USING (server_id, snapshot_at)),
bf AS (
  SELECT server_id, lower(trim(database_name)) AS k, max(finished_at) FILTER (WHERE backup_type = 'D') AS last_full
  FROM backups WHERE finished_at <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1, 2
), bs AS (
  SELECT inv.server_id, count(*) AS databases,
    count(*) FILTER (WHERE last_full IS NULL OR (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_full)) / 1000000 > 604800) AS overdue_or_never
  FROM inv LEFT JOIN bf ON bf.server_id = inv.server_id AND bf.k = lower(trim(inv.database_name)) GROUP BY 1
), er AS (
  SELECT server_id, count(*) AS errors_7d FROM pe
  WHERE NOT is_malformed AND event_name = 'error_raised' AND severity >= 16
    AND ts >= TIMESTAMP '2026-12-25 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1
), cpu AS (
  SELECT server_id, avg(counter_value) AS cpu_mean_24h FROM (SELECT DISTINCT * FROM perf_counters)
  WHERE counter_name = 'cpu_percent' AND counter_value IS NOT NULL
    AND ts >= TIMESTAMP '2026-12-31 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1
), c AS (
  SELECT DISTINCT sample_id, server_id, counter_name, ts, counter_value FROM perf_counters
  WHERE counter_kind = 'cumulative' AND counter_value IS NOT NULL
), r AS (
  SELECT * FROM (SELECT *, counter_value - lag(counter_value) OVER (PARTITION BY server_id, counter_name ORDER BY ts, sample_id) AS delta FROM c)
  WHERE delta < 0
), rg AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY server_id ORDER BY ts, sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM (SELECT *, lag(ts) OVER (PARTITION BY server_id ORDER BY ts, sample_id) AS prev FROM r)
), rs AS (
  SELECT server_id, count(*) AS restarts FROM (
    SELECT server_id, grp FROM rg GROUP BY 1, 2 HAVING count(DISTINCT counter_name) >= 2) GROUP BY 1
), lj AS (
  SELECT server_id, count(*) AS late_jobs FROM (
    SELECT server_id, job_name,
      min(committed_at) FILTER (WHERE NOT (delivered_at IS NOT NULL AND delivered_at <= TIMESTAMP '2027-01-01 00:00:00')) AS oldest
    FROM repl_commands WHERE committed_at <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1, 2)
  WHERE (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(oldest)) / 1e6 > 3600 GROUP BY 1
)
SELECT t.server_id, coalesce(databases, 0) AS databases, coalesce(overdue_or_never, 0) AS overdue_or_never,
  coalesce(errors_7d, 0) AS errors_7d, cpu_mean_24h, coalesce(restarts, 0) AS restarts, coalesce(late_jobs, 0) AS late_jobs
FROM t LEFT JOIN bs USING (server_id) LEFT JOIN er USING (server_id) LEFT JOIN cpu USING (server_id)
LEFT JOIN rs USING (server_id) LEFT JOIN lj USING (server_id)
