-- Databases whose latest state is not ONLINE, with the start of that state.
WITH s AS (SELECT DISTINCT * FROM database_snapshots),
latest AS (SELECT server_id, max(snapshot_at) AS last_at FROM s GROUP BY server_id),
cur AS (
  SELECT s.server_id, s.database_name, s.state AS cur, s.snapshot_at AS last_at FROM s
  JOIN latest ON latest.server_id = s.server_id AND latest.last_at = s.snapshot_at WHERE s.state <> 'ONLINE'
), brk AS (
  SELECT c.server_id, c.database_name, max(s.snapshot_at) AS brk FROM cur c
  JOIN s ON s.server_id = c.server_id AND s.database_name = c.database_name
  WHERE s.state IS DISTINCT FROM c.cur AND s.snapshot_at < c.last_at GROUP BY 1, 2
)
SELECT c.server_id, c.database_name, c.cur AS state, min(s.snapshot_at) AS since, count(*) AS runs_in_state
FROM cur c JOIN s ON s.server_id = c.server_id AND s.database_name = c.database_name
LEFT JOIN brk ON brk.server_id = c.server_id AND brk.database_name = c.database_name
WHERE brk.brk IS NULL OR s.snapshot_at > brk.brk
GROUP BY 1, 2, 3
