-- One row per server that is left once double registrations are merged, with its history counts.
WITH env AS (
  SELECT environment_id AS old_id, CASE WHEN trim(environment_name) <> '' THEN
    min(environment_id) OVER (PARTITION BY lower(trim(environment_name))) ELSE environment_id END AS new_id
  FROM environments
), purp AS (
  SELECT purpose_id AS old_id, CASE WHEN trim(purpose_name) <> '' THEN
    min(purpose_id) OVER (PARTITION BY lower(trim(purpose_name))) ELSE purpose_id END AS new_id
  FROM purposes
), srv AS (
  SELECT *, CASE WHEN trim(server_name) <> '' THEN
    min(server_id) OVER (PARTITION BY lower(trim(server_name))) ELSE server_id END AS new_id
  FROM servers
), merged AS (
  SELECT new_id AS server_id, count(*) AS merged_servers, bool_or(is_active) AS is_active,
    min(registered_at) AS registered_at
  FROM srv GROUP BY new_id
), ids AS (SELECT DISTINCT server_id, new_id FROM srv), history AS (
  SELECT server_id, 1 AS feed FROM database_snapshots UNION ALL SELECT server_id, 2 FROM backups
  UNION ALL SELECT server_id, 3 FROM xevents UNION ALL SELECT server_id, 4 FROM perf_counters
  UNION ALL SELECT server_id, 5 FROM repl_commands
), counts AS (
  SELECT ids.new_id AS server_id, count(*) FILTER (feed = 1) AS snapshots, count(*) FILTER (feed = 2) AS backups,
    count(*) FILTER (feed = 3) AS events, count(*) FILTER (feed = 4) AS samples, count(*) FILTER (feed = 5) AS commands
  FROM history JOIN ids USING (server_id) GROUP BY ids.new_id
)
SELECT m.server_id, merged_servers,
  coalesce((SELECT min(new_id) FROM env WHERE old_id = s.environment_id), s.environment_id) AS environment_id,
  coalesce((SELECT min(new_id) FROM purp WHERE old_id = s.purpose_id), s.purpose_id) AS purpose_id,
  m.is_active, m.registered_at, coalesce(snapshots, 0) AS snapshots, coalesce(c.backups, 0) AS backups,
  coalesce(events, 0) AS events, coalesce(samples, 0) AS samples, coalesce(commands, 0) AS commands
FROM merged m JOIN servers s ON s.server_id = m.server_id LEFT JOIN counts c ON c.server_id = m.server_id
