-- Delivered commands and latency percentiles per job and commit hour.
SELECT server_id, job_name, date_trunc('hour', committed_at) AS hour_start, count(*) AS commands,
  quantile_cont((epoch_us(delivered_at) - epoch_us(committed_at)) / 1e6, 0.5) AS p50_s,
  quantile_cont((epoch_us(delivered_at) - epoch_us(committed_at)) / 1e6, 0.99) AS p99_s,
  max((epoch_us(delivered_at) - epoch_us(committed_at)) / 1e6) AS max_s
FROM repl_commands WHERE delivered_at IS NOT NULL GROUP BY 1, 2, 3
