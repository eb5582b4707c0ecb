-- Servers, databases and size by environment and purpose, with environment subtotals and a grand total.
WITH latest AS (
  SELECT server_id, max(snapshot_at) AS snapshot_at FROM database_snapshots GROUP BY server_id
), dbs AS (
  SELECT DISTINCT s.server_id, s.database_name, s.snapshot_at, s.size_mb FROM database_snapshots s JOIN latest USING (server_id, snapshot_at)
), per_server AS (
  SELECT server_id, count(DISTINCT database_name) AS dbs, sum(size_mb) AS mb FROM dbs GROUP BY 1
), base AS (
  SELECT e.environment_name, p.purpose_name, ps.dbs, ps.mb FROM servers s
  LEFT JOIN environments e ON e.environment_id = s.environment_id
  LEFT JOIN purposes p ON p.purpose_id = s.purpose_id
  LEFT JOIN per_server ps ON ps.server_id = s.server_id
)
SELECT environment_name, purpose_name, 0 AS level, count(*) AS server_count,
  CAST(coalesce(sum(dbs), 0) AS BIGINT) AS database_count, CAST(coalesce(sum(mb), 0) AS BIGINT) AS size_mb
FROM base GROUP BY 1, 2
UNION ALL
SELECT environment_name, NULL, 1, count(*), CAST(coalesce(sum(dbs), 0) AS BIGINT), CAST(coalesce(sum(mb), 0) AS BIGINT)
FROM base GROUP BY 1
UNION ALL
SELECT NULL, NULL, 3, count(*), CAST(coalesce(sum(dbs), 0) AS BIGINT), CAST(coalesce(sum(mb), 0) AS BIGINT) FROM base
