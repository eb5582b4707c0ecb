-- Replication jobs with waiting commands and no recent delivery.
WITH c AS (
  SELECT *, delivered_at IS NOT NULL AND delivered_at <= TIMESTAMP '2027-01-01 00:00:00' AS delivered
  FROM repl_commands WHERE committed_at <= TIMESTAMP '2027-01-01 00:00:00'
), g AS (
  SELECT server_id, job_name, count(*) FILTER (WHERE NOT delivered) AS pending_count,
    max(delivered_at) FILTER (WHERE delivered) AS last_delivery,
    min(committed_at) FILTER (WHERE NOT delivered) AS oldest_pending,
    list_sort(list(DISTINCT article) FILTER (WHERE NOT delivered)) AS articles
  FROM c GROUP BY 1, 2
)
SELECT server_id, job_name, pending_count, last_delivery, oldest_pending, coalesce(articles, []::VARCHAR[]) AS articles FROM g
WHERE (pending_count >= 10 AND (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_delivery)) / 1e6 > 21600)
   OR (pending_count > 0 AND last_delivery IS NULL)
