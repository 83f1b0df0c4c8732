-- Databases of each instance's latest capture, counted by the environment and version of its active registry rows.
WITH cat AS (
  SELECT DISTINCT upper(trim(instance_name)) AS inst, database_id, captured_at FROM database_catalog
), latest AS (
  SELECT inst, max(captured_at) AS captured_at FROM cat GROUP BY inst
)
SELECT r.environment, r.sql_version, count(*) AS database_count
FROM cat JOIN latest USING (inst, captured_at)
JOIN server_registry r ON upper(trim(r.instance_name)) = cat.inst AND r.active_status = 1
GROUP BY r.environment, r.sql_version
