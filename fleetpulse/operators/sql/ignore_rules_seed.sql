-- Every active registry instance with each distinct standard ignore pattern, switched on.
SELECT r.instance_name, 1 AS text_status, p.pattern
FROM server_registry r
CROSS JOIN (SELECT DISTINCT pattern FROM log_ignore_patterns WHERE pattern IS NOT NULL) p
WHERE r.active_status = 1
