-- When each monitoring source last delivered per active server, and which are stale.
WITH t AS (SELECT server_id FROM servers WHERE is_active),
i AS (SELECT server_id, max(snapshot_at) AS v FROM database_snapshots WHERE snapshot_at <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1),
b AS (SELECT server_id, max(finished_at) AS v FROM backups WHERE finished_at <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1),
e AS (SELECT server_id, max(received_at) AS v FROM xevents WHERE received_at <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1),
s AS (SELECT server_id, max(ts) AS v FROM perf_counters WHERE ts <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1),
c AS (SELECT server_id, max(committed_at) AS v FROM repl_commands WHERE committed_at <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1)
SELECT t.server_id, i.v AS last_inventory, b.v AS last_backup, e.v AS last_event, s.v AS last_sample, c.v AS last_command,
  list_filter([
    CASE WHEN i.v IS NULL OR i.v < TIMESTAMP '2026-12-24 00:00:00' THEN 'inventory' END,
    CASE WHEN b.v IS NULL OR b.v < TIMESTAMP '2026-12-31 00:00:00' THEN 'backup' END,
    CASE WHEN e.v IS NULL OR e.v < TIMESTAMP '2026-12-31 00:00:00' THEN 'event' END,
    CASE WHEN s.v IS NULL OR s.v < TIMESTAMP '2026-12-31 00:00:00' THEN 'sample' END,
    CASE WHEN c.v IS NULL OR c.v < TIMESTAMP '2026-12-31 00:00:00' THEN 'command' END], lambda x: x IS NOT NULL) AS stale_sources
FROM t LEFT JOIN i USING (server_id) LEFT JOIN b USING (server_id) LEFT JOIN e USING (server_id)
LEFT JOIN s USING (server_id) LEFT JOIN c USING (server_id)
