-- Active instances per environment and version as stored; a null version counts 0.
SELECT environment, sql_version, count(sql_version) AS instance_count
FROM server_registry
WHERE active_status = 1
GROUP BY environment, sql_version
