-- Weekly inventory runs missed by active servers, with the length of the missed streak.
WITH weeks AS (SELECT range AS w FROM range(0, 13)),
grid AS (SELECT s.server_id, w FROM servers s, weeks WHERE s.is_active),
seen AS (
  SELECT DISTINCT server_id, CAST(floor((epoch_us(snapshot_at) - epoch_us(TIMESTAMP '2026-10-01 00:00:00')) / (7 * 86400e6)) AS BIGINT) AS w
  FROM database_snapshots
), missed AS (
  SELECT g.server_id, g.w FROM grid g LEFT JOIN seen ON seen.server_id = g.server_id AND seen.w = g.w WHERE seen.w IS NULL
), grp AS (
  SELECT *, w - row_number() OVER (PARTITION BY server_id ORDER BY w) AS g FROM missed
)
SELECT server_id, TIMESTAMP '2026-10-01 00:00:00' + INTERVAL 7 DAY * w AS week_start,
  CAST(row_number() OVER (PARTITION BY server_id, g ORDER BY w) AS INTEGER) AS missed_in_row
FROM grp
