-- Per server and receive day: deliveries, repeats, late and future events.
SELECT server_id, CAST(received_at AS DATE) AS day, count(*) AS delivery_count, count(DISTINCT event_id) AS event_count,
  count(*) - count(DISTINCT event_id) AS redelivered,
  count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 3600) AS late_count,
  count(*) FILTER (WHERE ts > received_at) AS future_count,
  max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM xevents GROUP BY 1, 2
