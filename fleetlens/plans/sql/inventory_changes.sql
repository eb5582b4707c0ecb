-- Databases added, removed or resized between two inventory runs.
WITH b AS (
  SELECT DISTINCT server_id, database_name, size_mb FROM database_snapshots
  WHERE snapshot_at >= TIMESTAMP '2026-12-17 00:00:00' AND snapshot_at < TIMESTAMP '2026-12-18 00:00:00'
), a AS (
  SELECT DISTINCT server_id, database_name, size_mb FROM database_snapshots
  WHERE snapshot_at >= TIMESTAMP '2026-12-24 00:00:00' AND snapshot_at < TIMESTAMP '2026-12-25 00:00:00'
)
SELECT coalesce(a.server_id, b.server_id) AS server_id, coalesce(a.database_name, b.database_name) AS database_name,
  CASE WHEN b.server_id IS NULL THEN 'added' WHEN a.server_id IS NULL THEN 'removed' ELSE 'resized' END AS change,
  b.size_mb AS before_mb, a.size_mb AS after_mb
FROM b FULL OUTER JOIN a ON a.server_id = b.server_id AND a.database_name = b.database_name
WHERE b.server_id IS NULL OR a.server_id IS NULL OR a.size_mb IS DISTINCT FROM b.size_mb
