-- Latest arrived test record of the job at or before each commit, and whether the command is overdue.
WITH t AS (SELECT * FROM repl_tracers WHERE latency_s IS NOT NULL),
matched AS (
  SELECT c.command_id, arg_max(t.tracer_id, (t.posted_at, t.tracer_id)) AS tracer_id
  FROM repl_commands c JOIN t USING (server_id, job_name)
  WHERE t.posted_at <= c.committed_at GROUP BY 1)
SELECT c.command_id, c.server_id, c.job_name, m.tracer_id,
       epoch_us(c.committed_at - t.posted_at) / 1e6 AS tracer_age_s,
       c.committed_at + to_seconds(t.latency_s) AS expected_at,
       CASE WHEN m.tracer_id IS NOT NULL THEN
         c.committed_at + to_seconds(t.latency_s) < TIMESTAMP '2027-01-01'
         AND (c.delivered_at IS NULL OR c.delivered_at > TIMESTAMP '2027-01-01') END AS is_overdue
FROM repl_commands c LEFT JOIN matched m USING (command_id) LEFT JOIN t ON t.tracer_id = m.tracer_id
