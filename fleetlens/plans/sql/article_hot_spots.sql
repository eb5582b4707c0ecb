-- The five articles with the most commands per replication job.
WITH g AS (SELECT server_id, job_name, article, count(*) AS commands FROM repl_commands GROUP BY 1, 2, 3),
r AS (
  SELECT *, commands / sum(commands) OVER (PARTITION BY server_id, job_name) AS share,
    CAST(row_number() OVER (PARTITION BY server_id, job_name ORDER BY commands DESC, article COLLATE "binary") AS INTEGER) AS rank
  FROM g
)
SELECT * FROM r WHERE rank <= 5
