-- Each catalog link's effective value of the 13 baseline options against the baseline.
WITH baseline(option_name, expected) AS (VALUES
  ('collation compatible', 'false'), ('data access', 'true'), ('dist', 'false'), ('pub', 'false'),
  ('rpc', 'true'), ('rpc out', 'true'), ('sub', 'false'), ('connect timeout', '0'), ('collation name', NULL),
  ('lazy schema validation', 'false'), ('query timeout', '0'), ('use remote collation', 'true'),
  ('remote proc transaction promotion', 'true')
), eff AS (
  SELECT lower(trim(link_name)) AS lk, lower(trim(option_name)) AS ok, arg_max_null(option_value, seq) AS actual
  FROM link_options GROUP BY 1, 2
)
SELECT l.link_name, b.option_name, b.expected, eff.actual,
  CASE WHEN eff.lk IS NULL THEN 'missing' WHEN lower(eff.actual) IS NOT DISTINCT FROM lower(b.expected) THEN 'ok' ELSE 'differs' END AS status
FROM links l CROSS JOIN baseline b
LEFT JOIN eff ON eff.lk = lower(trim(l.link_name)) AND eff.ok = lower(trim(b.option_name))
