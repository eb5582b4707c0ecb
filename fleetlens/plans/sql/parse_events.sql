-- One typed row per event (earliest delivery); malformed payloads flagged.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM xevents
  ) WHERE rn = 1
), checked AS (
  SELECT *, NOT regexp_full_match(payload, '(?s)\s*<event\s[^>]*>.*</event>\s*') AS is_malformed FROM firsts
), fields AS (
  SELECT event_id, server_id, ts, received_at, is_malformed,
    CASE WHEN NOT is_malformed THEN regexp_extract(payload, '^\s*<event name="([^"]*)"', 1) END AS event_name,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="duration_us"><value>') THEN regexp_extract(payload, '<data name="duration_us"><value>([^<]*)</value>', 1) END AS duration_us,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="cpu_us"><value>') THEN regexp_extract(payload, '<data name="cpu_us"><value>([^<]*)</value>', 1) END AS cpu_us,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="logical_reads"><value>') THEN regexp_extract(payload, '<data name="logical_reads"><value>([^<]*)</value>', 1) END AS logical_reads,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="error_number"><value>') THEN regexp_extract(payload, '<data name="error_number"><value>([^<]*)</value>', 1) END AS error_number,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="severity"><value>') THEN regexp_extract(payload, '<data name="severity"><value>([^<]*)</value>', 1) END AS severity,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="blocked_spid"><value>') THEN regexp_extract(payload, '<data name="blocked_spid"><value>([^<]*)</value>', 1) END AS blocked_spid,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="blocking_spid"><value>') THEN regexp_extract(payload, '<data name="blocking_spid"><value>([^<]*)</value>', 1) END AS blocking_spid,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="database_name"><value>') THEN regexp_extract(payload, '<data name="database_name"><value>([^<]*)</value>', 1) END AS database_name,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="message"><value>') THEN regexp_extract(payload, '<data name="message"><value>([^<]*)</value>', 1) END AS message,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<data name="wait_resource"><value>') THEN regexp_extract(payload, '<data name="wait_resource"><value>([^<]*)</value>', 1) END AS wait_resource,
    CASE WHEN NOT is_malformed AND regexp_matches(payload, '<action name="statement_text"><value>') THEN regexp_extract(payload, '(?s)<action name="statement_text"><value>([^<]*)</value>', 1) END AS statement_text
  FROM checked
)
SELECT event_id, server_id, ts, received_at, event_name,
  TRY_CAST(duration_us AS BIGINT) AS duration_us,
  TRY_CAST(cpu_us AS BIGINT) AS cpu_us,
  TRY_CAST(logical_reads AS BIGINT) AS logical_reads,
  TRY_CAST(error_number AS INTEGER) AS error_number,
  TRY_CAST(severity AS INTEGER) AS severity,
  TRY_CAST(blocked_spid AS INTEGER) AS blocked_spid,
  TRY_CAST(blocking_spid AS INTEGER) AS blocking_spid,
  replace(replace(replace(replace(replace(database_name, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS database_name,
  replace(replace(replace(replace(replace(message, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS message,
  replace(replace(replace(replace(replace(wait_resource, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS wait_resource,
  replace(replace(replace(replace(replace(statement_text, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS statement_text,
  is_malformed
FROM fields
