-- What became of the rows of every feed and day: repeated, set aside or stored.
WITH counted AS (
  SELECT 'database_snapshots' AS feed, snapshot_at::DATE AS day, count(*) AS rows_read, 0 AS kept, 0 AS set_aside
  FROM database_snapshots GROUP BY ALL
  UNION ALL SELECT 'database_snapshots', snapshot_at::DATE, 0, count(*), 0
  FROM (SELECT DISTINCT * FROM database_snapshots) GROUP BY ALL
  UNION ALL SELECT 'backups', finished_at::DATE, count(*), 0, 0 FROM backups GROUP BY ALL
  UNION ALL SELECT 'backups', finished_at::DATE, 0, count(*),
    count(*) FILTER (finished_at < started_at OR size_bytes IS NULL OR size_bytes <= 0
                     OR backup_type IS NULL OR backup_type NOT IN ('D', 'I', 'L'))
  FROM (SELECT DISTINCT * FROM backups) GROUP BY ALL
  UNION ALL SELECT 'xevents', received_at::DATE, count(*), 0, 0 FROM xevents GROUP BY ALL
  UNION ALL SELECT 'xevents', received_at::DATE, 0, count(*),
    count(*) FILTER (NOT regexp_full_match(payload, '(?s)\s*<event\s[^>]*>.*</event>\s*'))
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM xevents)
  WHERE rn = 1 GROUP BY ALL
  UNION ALL SELECT 'perf_counters', ts::DATE, count(*), count(DISTINCT sample_id), 0 FROM perf_counters GROUP BY ALL
  UNION ALL SELECT 'repl_commands', committed_at::DATE, count(*), count(DISTINCT command_id), 0
  FROM repl_commands GROUP BY ALL
)
SELECT feed, day, sum(rows_read)::BIGINT AS rows_read, sum(rows_read - kept)::BIGINT AS repeats,
  sum(set_aside)::BIGINT AS set_aside, sum(kept - set_aside)::BIGINT AS stored
FROM counted GROUP BY feed, day
