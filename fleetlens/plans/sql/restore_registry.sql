-- The restored servers table: the six registry columns of every snapshot row.
SELECT server_id, environment_id, purpose_id, server_name, is_active, remote_user FROM servers
