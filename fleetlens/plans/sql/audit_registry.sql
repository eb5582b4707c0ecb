-- Orphans, blank names, duplicate names and placeholder logins in the registry.
WITH sk AS (SELECT server_id, lower(rtrim(server_name)) AS k FROM servers WHERE server_name IS NOT NULL AND rtrim(server_name) <> ''),
sd AS (SELECT k FROM sk GROUP BY k HAVING count(*) > 1),
pk AS (SELECT purpose_id, lower(rtrim(purpose_name)) AS k FROM purposes WHERE purpose_name IS NOT NULL AND rtrim(purpose_name) <> ''),
pd AS (SELECT k FROM pk GROUP BY k HAVING count(*) > 1),
ek AS (SELECT environment_id, lower(rtrim(environment_name)) AS k FROM environments WHERE environment_name IS NOT NULL AND rtrim(environment_name) <> ''),
ed AS (SELECT k FROM ek GROUP BY k HAVING count(*) > 1)
SELECT DISTINCT * FROM (
  SELECT 'servers' AS table_name, server_id AS row_id, 'orphan_environment' AS issue FROM servers s
  WHERE environment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM environments e WHERE e.environment_id = s.environment_id)
  UNION ALL
  SELECT 'servers', server_id, 'orphan_purpose' FROM servers s
  WHERE purpose_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purposes p WHERE p.purpose_id = s.purpose_id)
  UNION ALL
  SELECT 'servers', server_id, 'blank_name' FROM servers WHERE server_name IS NULL OR rtrim(server_name) = ''
  UNION ALL
  SELECT 'servers', server_id, 'duplicate_name' FROM sk WHERE k IN (SELECT k FROM sd)
  UNION ALL
  SELECT 'servers', server_id, 'placeholder_user' FROM servers WHERE remote_user IS NULL OR trim(remote_user) = '' OR remote_user = '?'
  UNION ALL
  SELECT 'purposes', purpose_id, 'duplicate_name' FROM pk WHERE k IN (SELECT k FROM pd)
  UNION ALL
  SELECT 'environments', environment_id, 'duplicate_name' FROM ek WHERE k IN (SELECT k FROM ed)
)
