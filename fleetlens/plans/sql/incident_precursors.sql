-- Orders of one to three signals in the day before incidents and in the same hours a week earlier.
WITH seen AS (
  SELECT DISTINCT server_id, ts AS moment, event_name AS signal FROM ({{parse_events}})
  WHERE NOT is_malformed AND event_name IN ('error_raised', 'blocked_report', 'deadlock_report', 'attention')
  UNION SELECT server_id, hour_start + INTERVAL 1 HOUR, 'busy_hour' FROM server_load WHERE cpu_percent >= 80),
tickets AS (
  SELECT DISTINCT ON (incident_id) incident_id, server_id, category, opened_at FROM incidents
  WHERE opened_at >= TIMESTAMP '2026-12-19'),
windows AS (
  SELECT *, true AS before, opened_at AS until FROM tickets
  UNION ALL SELECT *, false, opened_at - INTERVAL 7 DAY FROM tickets),
inside AS (
  SELECT incident_id, category, before, moment, signal FROM windows JOIN seen USING (server_id)
  WHERE moment >= until - INTERVAL 24 HOUR AND moment < until),
firsts AS (SELECT incident_id, category, before, signal AS pattern, min(moment) AS done FROM inside GROUP BY ALL),
seconds AS (
  SELECT f.incident_id, f.category, f.before, f.pattern || ',' || i.signal AS pattern, min(i.moment) AS done
  FROM firsts f JOIN inside i ON (i.incident_id, i.before) = (f.incident_id, f.before) AND i.moment > f.done GROUP BY ALL),
thirds AS (
  SELECT f.incident_id, f.category, f.before, f.pattern || ',' || i.signal AS pattern, min(i.moment) AS done
  FROM seconds f JOIN inside i ON (i.incident_id, i.before) = (f.incident_id, f.before) AND i.moment > f.done GROUP BY ALL),
counts AS (
  SELECT category, pattern, count(*) FILTER (before) AS before_incident, count(*) FILTER (NOT before) AS ordinary
  FROM (FROM firsts UNION ALL FROM seconds UNION ALL FROM thirds) GROUP BY ALL)
SELECT category, pattern, incidents, before_incident, ordinary, (before_incident + 1) / (ordinary + 1) AS lift
FROM counts JOIN (SELECT category, count(*) AS incidents FROM tickets GROUP BY 1) USING (category) WHERE before_incident >= 5
