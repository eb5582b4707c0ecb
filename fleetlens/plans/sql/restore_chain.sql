-- Backups a restore to the latest point would use, per database.
WITH b AS (
  SELECT DISTINCT backup_id, server_id, lower(trim(database_name)) AS k, backup_type, finished_at FROM backups
  WHERE finished_at <= TIMESTAMP '2027-01-01 00:00:00' AND NOT is_copy_only
), f AS (
  SELECT server_id, k, arg_max(backup_id, (finished_at, backup_id)) AS full_backup_id, max(finished_at) AS full_at
  FROM b WHERE backup_type = 'D' GROUP BY 1, 2
), d AS (
  SELECT b.server_id, b.k, arg_max(b.backup_id, (b.finished_at, b.backup_id)) AS diff_backup_id, max(b.finished_at) AS diff_at
  FROM b JOIN f USING (server_id, k) WHERE b.backup_type = 'I' AND b.finished_at > f.full_at GROUP BY 1, 2
), c AS (
  SELECT f.*, d.diff_backup_id, d.diff_at, greatest(f.full_at, coalesce(d.diff_at, f.full_at)) AS base_at
  FROM f LEFT JOIN d USING (server_id, k)
), l AS (
  SELECT b.server_id, b.k, count(*) AS n, max(b.finished_at) AS log_at
  FROM b JOIN c USING (server_id, k) WHERE b.backup_type = 'L' AND b.finished_at > c.base_at GROUP BY 1, 2
)
SELECT c.server_id, c.k AS database_name, full_backup_id, diff_backup_id, coalesce(n, 0) AS log_count,
  greatest(full_at, coalesce(diff_at, full_at), coalesce(log_at, full_at)) AS restorable_to
FROM c LEFT JOIN l USING (server_id, k)
