-- Distinct machines of the base machine profile: active, enabled, remote access.
SELECT DISTINCT machine_name
FROM server_registry
WHERE active_status >= 1 AND is_enabled AND rdp_access = 1
