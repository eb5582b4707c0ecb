-- Databases on active servers per environment, purpose and full-backup status.
WITH latest AS (
  SELECT server_id, max(snapshot_at) AS snapshot_at FROM database_snapshots GROUP BY server_id
), inv AS (
  SELECT DISTINCT s.server_id, s.database_name FROM database_snapshots s JOIN latest USING (server_id, snapshot_at)
), b AS (
  SELECT server_id, lower(trim(database_name)) AS k, max(CASE WHEN backup_type = 'D' THEN finished_at END) AS last_full
  FROM backups WHERE finished_at <= TIMESTAMP '2027-01-01 00:00:00' GROUP BY 1, 2
), st AS (
  SELECT inv.server_id,
    CASE WHEN last_full IS NULL THEN 'never'
         WHEN (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(last_full)) / 1000000 > 604800 THEN 'overdue'
         ELSE 'ok' END AS status
  FROM inv LEFT JOIN b ON b.server_id = inv.server_id AND b.k = lower(trim(inv.database_name))
)
SELECT e.environment_name, p.purpose_name, st.status, count(*) AS database_count
FROM st JOIN servers s ON s.server_id = st.server_id AND s.is_active
LEFT JOIN environments e ON e.environment_id = s.environment_id
LEFT JOIN purposes p ON p.purpose_id = s.purpose_id
GROUP BY 1, 2, 3
