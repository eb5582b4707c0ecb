-- Mean counter rate per 5-minute bucket for buckets closed by the final watermark (greatest ts minus 30 minutes).
WITH c AS (
  SELECT DISTINCT sample_id, server_id, counter_name, ts, counter_value FROM perf_counters
  WHERE counter_kind = 'cumulative' AND counter_value IS NOT NULL
), l AS (
  SELECT *, counter_value - lag(counter_value) OVER w AS delta, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS el
  FROM c WINDOW w AS (PARTITION BY server_id, counter_name ORDER BY ts, sample_id)
), wm AS (SELECT max(ts) - INTERVAL 30 MINUTE AS w FROM c)
SELECT server_id, counter_name, time_bucket(INTERVAL '5 minutes', ts) AS bucket_start,
  avg(CASE WHEN delta >= 0 AND el <> 0 THEN delta / (el / 1e6) END) AS mean_rate,
  count(CASE WHEN delta >= 0 AND el <> 0 THEN 1 END) AS rate_count
FROM l GROUP BY 1, 2, 3
HAVING time_bucket(INTERVAL '5 minutes', ts) + INTERVAL 5 MINUTE <= (SELECT w FROM wm)
