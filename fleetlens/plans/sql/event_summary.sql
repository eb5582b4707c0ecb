-- Events per hour, server and event name, with total and largest duration.
WITH pe AS ({{parse_events}})
SELECT date_trunc('hour', ts) AS bucket_start, server_id, event_name, count(*) AS event_count,
  CAST(sum(duration_us) AS BIGINT) AS total_duration_us, max(duration_us) AS max_duration_us
FROM pe WHERE NOT is_malformed GROUP BY 1, 2, 3
