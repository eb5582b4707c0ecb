-- Backups much slower than the previous 20 of their database and type.
WITH b AS (SELECT DISTINCT * FROM backups),
h AS (
  SELECT backup_id, server_id, database_name, backup_type, finished_at,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s FROM b
), w AS (
  SELECT *, count(duration_s) OVER win AS n, avg(duration_s) OVER win AS baseline_mean_s,
    stddev_pop(duration_s) OVER win AS baseline_std_s
  FROM h WINDOW win AS (PARTITION BY server_id, database_name, backup_type ORDER BY finished_at, backup_id
                        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT backup_id, server_id, database_name, backup_type, duration_s, baseline_mean_s, baseline_std_s FROM w
WHERE n >= 5 AND duration_s > baseline_mean_s + 3 * baseline_std_s AND duration_s > 60
