-- Victim spid, process count and victim statement of each deadlock.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM xevents) WHERE rn = 1
), d AS (
  SELECT event_id, server_id, ts, payload,
    regexp_extract(payload, '<victimProcess id="([^"]*)"', 1) AS victim_id
  FROM firsts
  WHERE regexp_full_match(payload, '(?s)\s*<event\s[^>]*>.*</event>\s*')
    AND regexp_extract(payload, '^\s*<event name="([^"]*)"', 1) = 'deadlock_report'
), procs AS (
  SELECT event_id, unnest(regexp_extract_all(payload, '(?s)<process [^>]*>.*?</process>')) AS proc FROM d
), v AS (
  SELECT d.event_id,
    TRY_CAST(regexp_extract(p.proc, 'spid="([^"]*)"', 1) AS INTEGER) AS victim_spid,
    replace(replace(replace(replace(replace(regexp_extract(p.proc, '(?s)<inputbuf>(.*)</inputbuf>', 1),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS victim_statement
  FROM d JOIN procs p ON p.event_id = d.event_id
  WHERE regexp_extract(p.proc, '<process id="([^"]*)"', 1) = d.victim_id
)
SELECT d.event_id, d.server_id, d.ts, v.victim_spid,
  CAST(len(regexp_extract_all(d.payload, '<process ')) AS INTEGER) AS process_count, v.victim_statement
FROM d LEFT JOIN v ON v.event_id = d.event_id
