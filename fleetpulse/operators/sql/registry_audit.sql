-- Instances registered twice, not captured lately, not registered, or registered with another version than captured.
WITH r AS (
  SELECT upper(trim(instance_name)) AS inst, server_id, upper(trim(sql_version)) AS version,
         coalesce(active_status >= 1 AND sql_access = 1 AND is_enabled, false) AS selected
  FROM server_registry
), v AS (
  SELECT CAST(split_part(build, '.', 1) AS INTEGER) AS a, CAST(split_part(build, '.', 2) AS INTEGER) AS b, min(version_name) AS captured_version
  FROM build_catalog GROUP BY ALL
), latest AS (
  SELECT DISTINCT ON (upper(trim(instance_name))) upper(trim(instance_name)) AS inst, captured_at,
         CAST(split_part(product_version, '.', 1) AS INTEGER) AS a, CAST(split_part(product_version, '.', 2) AS INTEGER) AS b
  FROM instance_properties ORDER BY upper(trim(instance_name)), captured_at DESC
), p AS (
  SELECT inst, captured_version, captured_at >= (SELECT max(captured_at) - INTERVAL 7 DAY FROM instance_properties) AS recent
  FROM latest LEFT JOIN v USING (a, b)
), found AS (
  SELECT inst, 'registered_twice' AS finding, server_id FROM r WHERE inst IN (SELECT inst FROM r GROUP BY inst HAVING count(*) > 1)
  UNION ALL SELECT inst, 'not_captured', server_id FROM r WHERE selected AND inst NOT IN (SELECT inst FROM p WHERE recent)
  UNION ALL SELECT inst, 'not_registered', NULL FROM p WHERE inst NOT IN (SELECT inst FROM r)
  UNION ALL SELECT inst, 'wrong_version', server_id FROM r JOIN p USING (inst)
            WHERE captured_version IS NOT NULL AND version IS DISTINCT FROM upper(trim(captured_version))
)
SELECT inst AS instance_name, finding, coalesce(list(server_id ORDER BY server_id) FILTER (server_id IS NOT NULL), []) AS server_ids,
       any_value(captured_version) AS captured_version
FROM found LEFT JOIN p USING (inst) GROUP BY inst, finding
