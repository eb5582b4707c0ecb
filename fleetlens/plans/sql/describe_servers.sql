-- Servers with environment and purpose names.
SELECT s.server_id, s.server_name, s.is_active, s.environment_id, e.environment_name, s.purpose_id, p.purpose_name
FROM servers s LEFT JOIN environments e ON e.environment_id = s.environment_id
LEFT JOIN purposes p ON p.purpose_id = s.purpose_id
