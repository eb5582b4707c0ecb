-- Good backup rows, deduplicated, with their finish date.
SELECT DISTINCT *, CAST(finished_at AS DATE) AS finish_date FROM backups
WHERE finished_at >= started_at AND size_bytes > 0 AND backup_type IN ('D', 'I', 'L')
