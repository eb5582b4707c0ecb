-- Active servers a collection run visits.
SELECT server_id, server_name, remote_user FROM servers WHERE is_active
