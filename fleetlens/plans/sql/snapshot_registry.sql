-- Row counts of the three copied registry tables.
SELECT 'purposes' AS table_name, count(*) AS row_count FROM purposes
UNION ALL SELECT 'environments', count(*) FROM environments
UNION ALL SELECT 'servers', count(*) FROM servers
