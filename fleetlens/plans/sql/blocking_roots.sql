-- Each report's chain of causes, followed step by step until it ends or comes back to a report it has passed.
WITH RECURSIVE r AS (
  SELECT event_id, server_id, ts, ts - to_microseconds(duration_us) AS since, blocked_spid, blocking_spid
  FROM ({{parse_events}})
  WHERE NOT is_malformed AND event_name = 'blocked_report' AND duration_us >= 0
    AND blocked_spid IS NOT NULL AND blocking_spid IS NOT NULL),
causes AS (
  SELECT r.event_id, arg_max(c.event_id, (c.ts, -c.event_id)) AS cause
  FROM r JOIN r c ON c.server_id = r.server_id AND c.blocked_spid = r.blocking_spid AND c.since <= r.ts AND c.ts >= r.since
  GROUP BY 1),
ways AS (
  SELECT event_id, event_id AS last, [event_id] AS passed, false AS closed FROM r
  UNION ALL
  SELECT w.event_id, c.cause, list_append(passed, c.cause), list_contains(passed, c.cause)
  FROM ways w JOIN causes c ON c.event_id = w.last WHERE NOT closed),
ends AS (SELECT event_id, arg_max(passed, len(passed)) AS passed, bool_or(closed) AS in_cycle FROM ways GROUP BY 1),
roots AS (
  SELECT event_id, in_cycle, passed,
         CASE WHEN in_cycle THEN list_min(passed[list_position(passed, passed[-1]):]) ELSE passed[-1] END AS root FROM ends)
SELECT r.event_id, r.server_id, r.ts, o.root AS root_event_id, t.blocking_spid AS root_spid,
       (list_position(o.passed, o.root) - 1)::INT AS depth, o.in_cycle
FROM r JOIN roots o USING (event_id) JOIN r t ON t.event_id = o.root
