-- Every link option as it stood at 2026-11-15 00:00.
SELECT lower(trim(link_name)) AS link_name, lower(trim(option_name)) AS option_name,
  arg_max_null(option_value, seq) AS option_value, arg_max(set_at, seq) AS set_at, max(seq) AS seq
FROM link_options WHERE set_at <= TIMESTAMP '2026-11-15 00:00:00' GROUP BY 1, 2
