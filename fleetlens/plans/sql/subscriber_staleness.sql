-- How old each job's subscriber was, between arrivals of ever newer test records, cut arrived midnight.
WITH a AS (
  SELECT server_id, job_name, posted_at, posted_at + to_seconds(latency_s) AS arrived FROM repl_tracers
  WHERE latency_s >= 0 AND posted_at + to_seconds(latency_s) < TIMESTAMP '2027-01-01'),
steps AS (
  SELECT server_id, job_name, arrived,
         max(posted_at) OVER (PARTITION BY server_id, job_name ORDER BY arrived, posted_at ROWS UNBOUNDED PRECEDING) AS newest,
         lead(arrived, 1, TIMESTAMP '2027-01-01') OVER (PARTITION BY server_id, job_name ORDER BY arrived, posted_at) AS until
  FROM a),
cut AS (
  SELECT server_id, job_name, newest, day::DATE AS day, greatest(arrived, day) AS arrived, least(until, day + INTERVAL 1 DAY) AS until
  FROM steps, unnest(generate_series(date_trunc('day', arrived), until, INTERVAL 1 DAY)) AS u(day)
  WHERE until > arrived)
SELECT server_id, job_name, day, sum(epoch_us(until - arrived)) / 1e6 AS observed_s,
       sum(greatest(0, epoch_us(until - greatest(arrived, newest + INTERVAL 1 HOUR)))) / 1e6 AS stale_s,
       max(epoch_us(until - newest)) / 1e6 AS max_age_s
FROM cut WHERE until > arrived GROUP BY ALL
