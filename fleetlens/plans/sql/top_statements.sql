-- The 20 statement shapes with the largest total duration.
WITH pe AS ({{parse_events}}),
st AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(lower(statement_text),
      '(?:\bn)?''(?:[^'']|'''')*''', '?', 'g'), '\b[0-9]+\b', '?', 'g'), '\s+', ' ', 'g')) AS shape
  FROM pe WHERE NOT is_malformed AND event_name IN ('statement_done', 'rpc_done') AND statement_text IS NOT NULL
), g AS (
  SELECT shape, count(*) AS executions, CAST(sum(duration_us) AS BIGINT) AS total_duration_us,
    CAST(sum(cpu_us) AS BIGINT) AS total_cpu_us, CAST(sum(logical_reads) AS BIGINT) AS total_logical_reads,
    count(DISTINCT server_id) AS server_count
  FROM st GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_duration_us DESC NULLS LAST, shape COLLATE "binary") AS INTEGER) AS rank, *
FROM g ORDER BY total_duration_us DESC NULLS LAST, shape COLLATE "binary" LIMIT 20
