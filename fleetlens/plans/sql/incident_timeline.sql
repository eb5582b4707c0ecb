-- Notable events from all sources, numbered per server in time order.
WITH pe AS ({{parse_events}}),
errs AS (
  SELECT server_id, ts AS "at", 'error' AS kind, CAST(error_number AS VARCHAR) AS detail FROM pe
  WHERE NOT is_malformed AND event_name = 'error_raised' AND severity >= 16
),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM xevents) WHERE rn = 1),
dl AS (
  SELECT event_id, server_id, ts, payload, regexp_extract(payload, '<victimProcess id="([^"]*)"', 1) AS victim_id FROM firsts
  WHERE regexp_full_match(payload, '(?s)\s*<event\s[^>]*>.*</event>\s*')
    AND regexp_extract(payload, '^\s*<event name="([^"]*)"', 1) = 'deadlock_report'
), procs AS (
  SELECT event_id, unnest(regexp_extract_all(payload, '(?s)<process [^>]*>.*?</process>')) AS proc FROM dl
), vic AS (
  SELECT dl.event_id, TRY_CAST(regexp_extract(p.proc, 'spid="([^"]*)"', 1) AS INTEGER) AS spid
  FROM dl JOIN procs p ON p.event_id = dl.event_id WHERE regexp_extract(p.proc, '<process id="([^"]*)"', 1) = dl.victim_id
), deads AS (
  SELECT dl.server_id, dl.ts AS "at", 'deadlock' AS kind, CAST(vic.spid AS VARCHAR) AS detail FROM dl LEFT JOIN vic USING (event_id)
), br AS (SELECT * FROM pe WHERE NOT is_malformed AND event_name = 'blocked_report'),
chains AS (SELECT server_id, ts, max(duration_us) AS w FROM br GROUP BY 1, 2),
heads AS (
  SELECT DISTINCT a.server_id, a.ts, a.blocking_spid FROM br a WHERE a.blocking_spid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM br b WHERE b.server_id = a.server_id AND b.ts = a.ts AND b.blocked_spid = a.blocking_spid)
), blocks AS (
  SELECT c.server_id, c.ts AS "at", 'blocking' AS kind,
    coalesce((SELECT string_agg(CAST(h.blocking_spid AS VARCHAR), ',' ORDER BY h.blocking_spid) FROM heads h
              WHERE h.server_id = c.server_id AND h.ts = c.ts), '') AS detail
  FROM chains c WHERE c.w >= 60000000
), c AS (
  SELECT DISTINCT sample_id, server_id, counter_name, ts, counter_value FROM perf_counters
  WHERE counter_kind = 'cumulative' AND counter_value IS NOT NULL
), r AS (
  SELECT * FROM (SELECT *, counter_value - lag(counter_value) OVER (PARTITION BY server_id, counter_name ORDER BY ts, sample_id) AS delta FROM c)
  WHERE delta < 0
), rg AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 600000000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY server_id ORDER BY ts, sample_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM (SELECT *, lag(ts) OVER (PARTITION BY server_id ORDER BY ts, sample_id) AS prev FROM r)
), rst AS (
  SELECT server_id, min(ts) AS "at", 'restart' AS kind, NULL::VARCHAR AS detail FROM rg GROUP BY server_id, grp
  HAVING count(DISTINCT counter_name) >= 2
), clk AS (
  SELECT server_id, started_at AS "at", 'failed_clock' AS kind, CAST(backup_id AS VARCHAR) AS detail
  FROM (SELECT DISTINCT * FROM backups) WHERE finished_at < started_at
), inc AS (
  SELECT * FROM errs UNION ALL SELECT * FROM deads UNION ALL SELECT * FROM blocks UNION ALL SELECT * FROM rst UNION ALL SELECT * FROM clk
)
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY "at", kind COLLATE "binary", detail COLLATE "binary" NULLS FIRST) AS seq, "at", kind, detail
FROM inc
