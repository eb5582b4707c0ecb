-- Exact number of distinct statement shapes per server and day (the estimate's target).
WITH pe AS ({{parse_events}}),
st AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(lower(statement_text),
      '(?:\bn)?''(?:[^'']|'''')*''', '?', 'g'), '\b[0-9]+\b', '?', 'g'), '\s+', ' ', 'g')) AS shape
  FROM pe WHERE NOT is_malformed AND event_name IN ('statement_done', 'rpc_done') AND statement_text IS NOT NULL
)
SELECT server_id, CAST(ts AS DATE) AS day, count(DISTINCT shape) AS approx_shapes FROM st GROUP BY 1, 2
