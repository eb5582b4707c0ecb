-- Statement shapes whose mean duration on a server at least doubled in the last week.
WITH pe AS ({{parse_events}}),
st AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(lower(statement_text),
      '(?:\bn)?''(?:[^'']|'''')*''', '?', 'g'), '\b[0-9]+\b', '?', 'g'), '\s+', ' ', 'g')) AS shape
  FROM pe WHERE NOT is_malformed AND event_name IN ('statement_done', 'rpc_done') AND statement_text IS NOT NULL
    AND duration_us IS NOT NULL AND ts >= TIMESTAMP '2026-11-27 00:00:00' AND ts < TIMESTAMP '2027-01-01 00:00:00'
), g AS (
  SELECT server_id, shape,
    count(*) FILTER (WHERE ts >= TIMESTAMP '2026-12-25 00:00:00') AS recent_count,
    count(*) FILTER (WHERE ts < TIMESTAMP '2026-12-25 00:00:00') AS baseline_count,
    avg(duration_us) FILTER (WHERE ts >= TIMESTAMP '2026-12-25 00:00:00') AS recent_avg_us,
    avg(duration_us) FILTER (WHERE ts < TIMESTAMP '2026-12-25 00:00:00') AS baseline_avg_us
  FROM st GROUP BY 1, 2
)
SELECT *, recent_avg_us / baseline_avg_us AS ratio FROM g
WHERE recent_count >= 5 AND baseline_count >= 5 AND recent_avg_us >= 2 * baseline_avg_us
