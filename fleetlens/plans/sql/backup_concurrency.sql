-- Running number of backups at every moment it changes, per server and over the fleet (server NULL).
WITH b AS (SELECT DISTINCT backup_id, server_id, started_at, finished_at FROM backups WHERE finished_at > started_at),
scoped AS (SELECT server_id, started_at, finished_at FROM b UNION ALL SELECT -1, started_at, finished_at FROM b),
points AS (
  SELECT server_id, moment, sum(delta) AS delta FROM (
    SELECT server_id, started_at AS moment, 1 AS delta FROM scoped UNION ALL SELECT server_id, finished_at, -1 FROM scoped)
  GROUP BY ALL HAVING sum(delta) != 0),
steps AS (
  SELECT server_id, moment, sum(delta) OVER w AS n, lead(moment) OVER w AS until
  FROM points WINDOW w AS (PARTITION BY server_id ORDER BY moment))
SELECT nullif(server_id, -1) AS server_id, max(n)::BIGINT AS peak, arg_max(moment, (n, -epoch_us(moment))) AS peak_from,
       arg_max(until, (n, -epoch_us(moment))) AS peak_to,
       coalesce(sum(epoch_us(until - moment)) FILTER (n >= 1), 0) / 1e6 AS busy_s,
       coalesce(sum(epoch_us(until - moment)) FILTER (n >= 2), 0) / 1e6 AS overlap_s
FROM steps GROUP BY steps.server_id
