-- Every stored server row, three columns, unchanged.
SELECT server_id, server_name, is_active FROM servers
