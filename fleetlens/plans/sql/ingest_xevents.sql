-- Parsed events, one per event_id at its earliest delivery, well-formed payloads only.
WITH pe AS ({{parse_events}}),
sess AS (SELECT event_id, arg_min(session_name, received_at) AS session_name FROM xevents GROUP BY 1)
SELECT pe.event_id, pe.server_id, sess.session_name, pe.event_name, pe.ts, pe.received_at, CAST(pe.ts AS DATE) AS event_date,
  pe.duration_us, pe.database_name, pe.statement_text
FROM pe JOIN sess USING (event_id) WHERE NOT pe.is_malformed
