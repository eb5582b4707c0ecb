-- Delivered and pending commands, latency and lag per replication job at 2027-01-01.
WITH c AS (
  SELECT *, delivered_at IS NOT NULL AND delivered_at <= TIMESTAMP '2027-01-01 00:00:00' AS delivered
  FROM repl_commands WHERE committed_at <= TIMESTAMP '2027-01-01 00:00:00'
), g AS (
  SELECT server_id, job_name, count(*) FILTER (WHERE delivered) AS delivered_count,
    count(*) FILTER (WHERE NOT delivered) AS pending_count,
    avg((epoch_us(delivered_at) - epoch_us(committed_at)) / 1e6) FILTER (WHERE delivered) AS avg_latency_s,
    max((epoch_us(delivered_at) - epoch_us(committed_at)) / 1e6) FILTER (WHERE delivered) AS max_latency_s,
    min(committed_at) FILTER (WHERE NOT delivered) AS oldest
  FROM c GROUP BY 1, 2
)
SELECT server_id, job_name, delivered_count, pending_count, avg_latency_s, max_latency_s,
  coalesce((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(oldest)) / 1e6, 0) AS lag_s,
  coalesce((epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(oldest)) / 1e6, 0) > 3600 AS is_late
FROM g
