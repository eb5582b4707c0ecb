-- Blocking chains (reports sharing server and ts) with their head blockers.
WITH pe AS ({{parse_events}}),
r AS (SELECT * FROM pe WHERE NOT is_malformed AND event_name = 'blocked_report'),
g AS (
  SELECT server_id, ts, count(*) AS report_count, count(DISTINCT blocked_spid) AS blocked_count,
    max(duration_us) AS max_wait_us,
    arg_max_null(database_name, (coalesce(duration_us, -9223372036854775807), -event_id)) AS database_name
  FROM r GROUP BY 1, 2
), heads AS (
  SELECT DISTINCT a.server_id, a.ts, a.blocking_spid FROM r a
  WHERE a.blocking_spid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM r b WHERE b.server_id = a.server_id AND b.ts = a.ts AND b.blocked_spid = a.blocking_spid)
), h AS (
  SELECT server_id, ts, list_sort(list(blocking_spid)) AS head_blockers FROM heads GROUP BY 1, 2
)
SELECT g.server_id, g.ts, report_count, blocked_count, coalesce(h.head_blockers, []::INTEGER[]) AS head_blockers,
  max_wait_us, database_name
FROM g LEFT JOIN h USING (server_id, ts)
