-- Databases of the latest capture on base-profile instances that break a backup rule.
WITH cat AS (
  SELECT *, upper(trim(instance_name)) AS inst FROM database_catalog
), latest AS (
  SELECT inst, max(captured_at) AS captured_at FROM cat GROUP BY inst
), dbs AS (
  SELECT DISTINCT ON (inst, database_name) inst, database_name, recovery_model_desc
  FROM cat JOIN latest USING (inst, captured_at)
  WHERE database_id <> 2 AND upper(trim(state_desc)) <> 'RESTORING'
    AND coalesce(upper(trim(ag_replica_role)), '') <> 'SECONDARY'
    AND inst IN (SELECT upper(trim(instance_name)) FROM server_registry
                 WHERE active_status >= 1 AND sql_access = 1 AND is_enabled)
), last AS (
  SELECT upper(trim(instance_name)) AS inst, database_name,
         max(CASE WHEN backup_type = 'D' THEN backup_finish END) AS last_full,
         max(CASE WHEN backup_type = 'I' THEN backup_finish END) AS last_diff,
         max(CASE WHEN backup_type = 'L' THEN backup_finish END) AS last_log
  FROM backup_history GROUP BY ALL
), j AS (
  SELECT d.inst, d.database_name, d.recovery_model_desc, l.last_full, l.last_diff, l.last_log,
         coalesce(l.last_full >= TIMESTAMP '2027-01-01' - INTERVAL 4 DAY, false) AS full4,
         coalesce(l.last_full >= TIMESTAMP '2027-01-01' - INTERVAL 24 HOUR, false) AS full1,
         coalesce(l.last_diff >= TIMESTAMP '2027-01-01' - INTERVAL 24 HOUR, false) AS diff1,
         coalesce(l.last_log >= TIMESTAMP '2027-01-01' - INTERVAL 1 HOUR, false) AS log1
  FROM dbs d LEFT JOIN last l ON l.inst = d.inst AND l.database_name = d.database_name
)
SELECT inst AS instance_name, database_name, 'no_full_or_diff' AS finding, last_full, last_diff, last_log FROM j WHERE NOT full4 AND NOT diff1
UNION ALL
SELECT inst, database_name, 'no_recent_backup', last_full, last_diff, last_log FROM j WHERE NOT full1 AND NOT diff1
UNION ALL
SELECT inst, database_name, 'no_log', last_full, last_diff, last_log FROM j WHERE upper(trim(recovery_model_desc)) = 'FULL' AND NOT log1
