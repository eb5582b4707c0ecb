-- What monitoring saw on a server in the 24 hours before each incident.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM xevents
  ) WHERE rn = 1
), seen AS (
  SELECT server_id, ts, regexp_extract(payload, '^\s*<event name="([^"]*)"', 1) AS event_name
  FROM firsts WHERE regexp_full_match(payload, '(?s)\s*<event\s[^>]*>.*</event>\s*')
), tickets AS (
  SELECT DISTINCT incident_id, server_id, opened_at, category, opened_at - INTERVAL 24 HOUR AS since FROM incidents
), cpu AS (
  SELECT incident_id, max(cpu_percent) AS cpu_max
  FROM tickets t JOIN server_load l ON l.server_id = t.server_id
    AND l.hour_start < t.opened_at AND l.hour_start + INTERVAL 1 HOUR > t.since
  GROUP BY incident_id
), events AS (
  SELECT incident_id, count(*) FILTER (event_name = 'error_raised') AS errors,
    count(*) FILTER (event_name = 'blocked_report') AS blocked,
    count(*) FILTER (event_name = 'deadlock_report') AS deadlocks
  FROM tickets t JOIN seen e ON e.server_id = t.server_id AND e.ts >= t.since AND e.ts < t.opened_at
  GROUP BY incident_id
), runs AS (
  SELECT incident_id, count(DISTINCT backup_id) AS backups_running
  FROM tickets t JOIN backups b ON b.server_id = t.server_id AND b.started_at < t.opened_at
    AND b.finished_at > t.since AND b.finished_at >= b.started_at
  GROUP BY incident_id
)
SELECT incident_id, server_id, opened_at, category, cpu_max, coalesce(errors, 0) AS errors,
  coalesce(blocked, 0) AS blocked, coalesce(deadlocks, 0) AS deadlocks, coalesce(backups_running, 0) AS backups_running
FROM tickets LEFT JOIN cpu USING (incident_id) LEFT JOIN events USING (incident_id) LEFT JOIN runs USING (incident_id)
