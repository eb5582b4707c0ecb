-- Straight-line forecast of each server's total database size 90 days after its last run.
WITH s AS (SELECT DISTINCT * FROM database_snapshots),
t AS (
  SELECT server_id, snapshot_at, CAST(coalesce(sum(size_mb), 0) AS BIGINT) AS total_mb,
    (epoch_us(snapshot_at) - epoch_us(TIMESTAMP '2026-10-01 00:00:00')) / 86400e6 AS x
  FROM s GROUP BY 1, 2
), g AS (
  SELECT server_id, count(*) AS runs, arg_max(total_mb, snapshot_at) AS last_total_mb, max(x) AS last_x,
    avg(x) AS mx, avg(CAST(total_mb AS DOUBLE)) AS my,
    CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(CAST(total_mb AS DOUBLE), x) / var_pop(x) END AS slope
  FROM t GROUP BY 1
)
SELECT server_id, runs, last_total_mb, slope AS slope_mb_per_day, my + slope * (last_x + 90 - mx) AS forecast_mb FROM g
