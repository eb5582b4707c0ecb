-- Per environment: server links whose options drift from the baseline.
WITH baseline(option_name, expected) AS (VALUES
  ('collation compatible', 'false'), ('data access', 'true'), ('dist', 'false'), ('pub', 'false'),
  ('rpc', 'true'), ('rpc out', 'true'), ('sub', 'false'), ('connect timeout', '0'), ('collation name', NULL),
  ('lazy schema validation', 'false'), ('query timeout', '0'), ('use remote collation', 'true'),
  ('remote proc transaction promotion', 'true')
), eff AS (
  SELECT lower(trim(link_name)) AS lk, lower(trim(option_name)) AS ok, arg_max_null(option_value, seq) AS actual
  FROM link_options GROUP BY 1, 2
), audit AS (
  SELECT l.link_name,
    CASE WHEN eff.lk IS NULL THEN 'missing' WHEN lower(eff.actual) IS NOT DISTINCT FROM lower(b.expected) THEN 'ok' ELSE 'differs' END AS status
  FROM links l CROSS JOIN baseline b
  LEFT JOIN eff ON eff.lk = lower(trim(l.link_name)) AND eff.ok = lower(trim(b.option_name))
), per_link AS (
  SELECT link_name, count(*) FILTER (WHERE status = 'differs') AS d, count(*) FILTER (WHERE status = 'missing') AS m,
    count(*) FILTER (WHERE status <> 'ok') AS bad FROM audit GROUP BY 1
), owner AS (
  SELECT lower(trim(s.server_name)) AS k, arg_min(e.environment_name, s.server_id) AS environment_name, min(s.server_id) AS sid
  FROM servers s LEFT JOIN environments e ON e.environment_id = s.environment_id GROUP BY 1
), owner2 AS (
  SELECT o.k, e.environment_name FROM owner o JOIN servers s ON s.server_id = o.sid
  LEFT JOIN environments e ON e.environment_id = s.environment_id
)
SELECT o.environment_name, count(*) AS links, count(*) FILTER (WHERE bad > 0) AS drifting_links,
  CAST(sum(d) AS BIGINT) AS differs_count, CAST(sum(m) AS BIGINT) AS missing_count
FROM per_link p JOIN owner2 o ON o.k = lower(p.link_name)
GROUP BY 1
