-- Host, port, platform and validity of every server name.
WITH p AS (
  SELECT server_id, platform AS given,
    lower(trim(CASE WHEN strpos(server_name, ',') > 0 THEN split_part(server_name, ',', 1) ELSE server_name END)) AS host,
    CASE WHEN strpos(server_name, ',') > 0 THEN trim(substr(server_name, strpos(server_name, ',') + 1)) END AS port_text
  FROM servers
), q AS (
  SELECT *, CASE WHEN port_text IS NULL THEN 1433
                 WHEN regexp_full_match(port_text, '[+-]?[0-9]+') AND TRY_CAST(port_text AS INTEGER) BETWEEN 1 AND 65535
                 THEN TRY_CAST(port_text AS INTEGER) END AS port
  FROM p
)
SELECT server_id, host, CAST(port AS INTEGER) AS port,
  coalesce(given, CASE WHEN host = '' THEN NULL
                       WHEN NOT suffix(host, '.cloud.example.test') THEN 'standalone'
                       WHEN strpos(substr(host, 1, length(host) - length('.cloud.example.test')), '.') = 0 THEN 'cloud_database'
                       ELSE 'managed_instance' END) AS platform,
  host <> '' AND port IS NOT NULL AS is_valid
FROM q
