-- Filled values and distinct names of every column that the export masks.
WITH v AS (
  SELECT 'servers' AS table_name, 'server_name' AS column_name, server_name AS v FROM servers
  UNION ALL SELECT 'servers', 'remote_user', remote_user FROM servers
  UNION ALL SELECT 'links', 'link_name', link_name FROM links
  UNION ALL SELECT 'links', 'data_source', data_source FROM links
  UNION ALL SELECT 'links', 'catalog', catalog FROM links
  UNION ALL SELECT 'links', 'remote_user', remote_user FROM links
  UNION ALL SELECT 'database_snapshots', 'database_name', database_name FROM database_snapshots
  UNION ALL SELECT 'backups', 'database_name', database_name FROM backups
  UNION ALL SELECT 'repl_commands', 'job_name', job_name FROM repl_commands
  UNION ALL SELECT 'xevents', 'database_name', CASE WHEN regexp_full_match(payload, '(?s)\s*<event\s[^>]*>.*</event>\s*')
    THEN regexp_extract(payload, '<data name="database_name"><value>([^<]*)</value>', 1) END FROM xevents
)
SELECT table_name, column_name, count(*) FILTER (trim(v) <> '') AS filled,
  count(DISTINCT lower(trim(v))) FILTER (trim(v) <> '') AS names
FROM v GROUP BY ALL
