-- Least-squares growth in MB per day of each database.
WITH s AS (SELECT DISTINCT * FROM database_snapshots WHERE size_mb IS NOT NULL),
x AS (SELECT *, (epoch_us(snapshot_at) - epoch_us(TIMESTAMP '2026-10-01 00:00:00')) / 86400e6 AS x, CAST(size_mb AS DOUBLE) AS y FROM s)
SELECT server_id, database_name, count(*) AS points, arg_min(size_mb, snapshot_at) AS first_mb,
  arg_max(size_mb, snapshot_at) AS last_mb,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS growth_mb_per_day
FROM x GROUP BY 1, 2
