-- Links a collection needs: one per valid server, plus one per database of a cloud database.
WITH p AS (
  SELECT server_id, platform AS given, remote_user,
    lower(trim(CASE WHEN strpos(server_name, ',') > 0 THEN split_part(server_name, ',', 1) ELSE server_name END)) AS host,
    CASE WHEN strpos(server_name, ',') > 0 THEN trim(substr(server_name, strpos(server_name, ',') + 1)) END AS port_text
  FROM servers
), q AS (
  SELECT *, CASE WHEN port_text IS NULL THEN 1433
                 WHEN regexp_full_match(port_text, '[+-]?[0-9]+') AND TRY_CAST(port_text AS INTEGER) BETWEEN 1 AND 65535
                 THEN TRY_CAST(port_text AS INTEGER) END AS port,
    coalesce(given, CASE WHEN host = '' THEN NULL
                         WHEN NOT suffix(host, '.cloud.example.test') THEN 'standalone'
                         WHEN strpos(substr(host, 1, length(host) - length('.cloud.example.test')), '.') = 0 THEN 'cloud_database'
                         ELSE 'managed_instance' END) AS platform
  FROM p
), ep AS (
  SELECT *, CASE WHEN port_text IS NOT NULL THEN host || ',' || port_text ELSE host END AS src
  FROM q WHERE host <> '' AND port IS NOT NULL
), latest AS (
  SELECT server_id, max(snapshot_at) AS snapshot_at FROM database_snapshots GROUP BY server_id
), dbs AS (
  SELECT DISTINCT s.server_id, s.database_name FROM database_snapshots s JOIN latest USING (server_id, snapshot_at)
  WHERE lower(s.database_name) <> 'master'
), links AS (
  SELECT src AS link_name, server_id, src AS data_source, CASE WHEN platform = 'cloud_database' THEN 'master' END AS catalog,
    remote_user, platform, 0 AS kind FROM ep
  UNION ALL
  SELECT ep.host || '.' || dbs.database_name, ep.server_id, ep.src, dbs.database_name, ep.remote_user, ep.platform, 1
  FROM ep JOIN dbs ON dbs.server_id = ep.server_id WHERE ep.platform = 'cloud_database'
)
SELECT link_name, server_id, data_source, catalog, remote_user, platform FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(link_name) ORDER BY server_id, kind, catalog) AS rn FROM links
) WHERE rn = 1
