-- What retention at 2026-12-02 does with the rows of every feed and day.
WITH s AS (
  SELECT 'database_snapshots' AS feed, snapshot_at AS moment, snapshot_at = max(snapshot_at) OVER (PARTITION BY server_id) AS needed
  FROM (SELECT DISTINCT * FROM database_snapshots)
), b AS (
  SELECT 'backups' AS feed, finished_at AS moment, coalesce(finished_at >= max(finished_at) FILTER (
      finished_at < TIMESTAMP '2026-12-02' AND backup_type = 'D' AND NOT is_copy_only AND finished_at >= started_at)
    OVER (PARTITION BY server_id, lower(trim(database_name))), false) AS needed
  FROM (SELECT DISTINCT * FROM backups)
), k AS (
  SELECT * FROM s UNION ALL SELECT * FROM b
  UNION ALL SELECT 'xevents', min(received_at), false FROM xevents GROUP BY event_id
  UNION ALL SELECT 'repl_commands', min(committed_at), max(delivered_at) IS NULL FROM repl_commands GROUP BY command_id
), r AS (
  SELECT 'database_snapshots' AS feed, snapshot_at AS moment FROM database_snapshots
  UNION ALL SELECT 'backups', finished_at FROM backups
  UNION ALL SELECT 'xevents', received_at FROM xevents
  UNION ALL SELECT 'repl_commands', committed_at FROM repl_commands
), c AS (
  SELECT feed, moment::DATE AS day, 0 AS n, (moment >= TIMESTAMP '2026-12-02')::INT AS recent,
    (moment < TIMESTAMP '2026-12-02' AND needed)::INT AS needed, (moment < TIMESTAMP '2026-12-02' AND NOT needed)::INT AS archived FROM k
  UNION ALL SELECT feed, moment::DATE, 1, 0, 0, 0 FROM r
)
SELECT feed, day, sum(n)::BIGINT AS rows_read, sum(n - recent - needed - archived)::BIGINT AS repeats,
  sum(recent)::BIGINT AS recent, sum(needed)::BIGINT AS needed, sum(archived)::BIGINT AS archived
FROM c GROUP BY feed, day
