-- Commits, deliveries and backlog per replication job after the whole change stream.
SELECT server_id, job_name, count(*) AS commits, count(delivered_at) AS deliveries, count(*) - count(delivered_at) AS backlog
FROM repl_commands GROUP BY 1, 2
