-- Periods of unchanged state, recovery model and compatibility level per database.
WITH s AS (SELECT DISTINCT server_id, database_name, snapshot_at, state, recovery_model, compat_level FROM database_snapshots),
m AS (
  SELECT *, row_number() OVER w AS rn,
    (state, recovery_model, compat_level) IS DISTINCT FROM
      (lag(state) OVER w, lag(recovery_model) OVER w, lag(compat_level) OVER w) AS changed
  FROM s WINDOW w AS (PARTITION BY server_id, database_name ORDER BY snapshot_at)
), starts AS (SELECT * FROM m WHERE rn = 1 OR changed)
SELECT server_id, database_name, snapshot_at AS valid_from,
  lead(snapshot_at) OVER (PARTITION BY server_id, database_name ORDER BY snapshot_at) AS valid_to,
  state, recovery_model, compat_level,
  lead(snapshot_at) OVER (PARTITION BY server_id, database_name ORDER BY snapshot_at) IS NULL AS is_current
FROM starts
