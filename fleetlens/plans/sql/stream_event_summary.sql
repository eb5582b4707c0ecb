-- Hourly event summary for buckets closed by the final watermark; malformed and future-stamped rows go before repeats do.
WITH xevents AS (
  SELECT * FROM main.xevents
  WHERE regexp_full_match(payload, '(?s)\s*<event\s[^>]*>.*</event>\s*') AND epoch_us(ts) - epoch_us(received_at) <= 300000000),
kept AS ({{parse_events}}),
wm AS (SELECT max(ts) - INTERVAL 1 HOUR AS w FROM kept)
SELECT date_trunc('hour', ts) AS bucket_start, server_id, event_name, count(*) AS event_count,
  CAST(sum(duration_us) AS BIGINT) AS total_duration_us, max(duration_us) AS max_duration_us
FROM kept GROUP BY 1, 2, 3
HAVING date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT w FROM wm)
