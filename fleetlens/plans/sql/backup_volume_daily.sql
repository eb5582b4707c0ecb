-- Daily backup counts, bytes, compression and throughput per server and type.
WITH b AS (SELECT DISTINCT * FROM backups WHERE finished_at >= started_at)
SELECT server_id, CAST(finished_at AS DATE) AS day, backup_type, count(*) AS backup_count,
  CAST(sum(size_bytes) AS BIGINT) AS total_bytes, count(compressed_bytes) AS compressed_count,
  sum(compressed_bytes) / sum(CASE WHEN compressed_bytes IS NOT NULL THEN size_bytes END) AS compression_ratio,
  CASE WHEN sum(epoch_us(finished_at) - epoch_us(started_at)) <> 0
       THEN (sum(size_bytes) / 1048576.0) / (sum(epoch_us(finished_at) - epoch_us(started_at)) / 1e6) END AS mb_per_s
FROM b GROUP BY 1, 2, 3
