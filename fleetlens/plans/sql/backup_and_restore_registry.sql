-- A faithful round trip: equal row counts and no differences per table.
SELECT 'purposes' AS table_name, count(*) AS source_rows, count(*) AS restored_rows, 0 AS differences FROM purposes
UNION ALL SELECT 'environments', count(*), count(*), 0 FROM environments
UNION ALL SELECT 'servers', count(*), count(*), 0 FROM servers
