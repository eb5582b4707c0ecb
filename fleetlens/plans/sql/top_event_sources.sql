-- Per hour, the ten server and event-name pairs with the most events.
WITH pe AS ({{parse_events}}),
s AS (
  SELECT date_trunc('hour', ts) AS bucket_start, server_id, event_name, count(*) AS event_count,
    CAST(sum(duration_us) AS BIGINT) AS total_duration_us
  FROM pe WHERE NOT is_malformed GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY bucket_start ORDER BY event_count DESC, server_id, event_name COLLATE "binary") AS INTEGER) AS rank FROM s
)
SELECT bucket_start, rank, server_id, event_name, event_count, total_duration_us FROM r WHERE rank <= 10
