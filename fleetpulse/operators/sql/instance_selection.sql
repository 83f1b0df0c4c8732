-- Registry rows of the base profile: active, SQL access, enabled.
SELECT server_id, instance_name, machine_name, environment
FROM server_registry
WHERE active_status >= 1 AND sql_access = 1 AND is_enabled
