-- Duration, gap since the previous backup and size change per backup.
WITH b AS (SELECT DISTINCT * FROM backups)
SELECT backup_id, server_id, database_name, backup_type, finished_at,
  (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_s,
  (epoch_us(finished_at) - epoch_us(lag(finished_at) OVER w)) / 1e6 AS gap_s,
  size_bytes - lag(size_bytes) OVER w AS size_delta
FROM b
WINDOW w AS (PARTITION BY server_id, database_name, backup_type ORDER BY finished_at, backup_id)
