-- Databases of the latest capture, less tempdb, that have no full backup at all.
WITH cat AS (
  SELECT *, upper(trim(instance_name)) AS inst FROM database_catalog
), dbs AS (
  SELECT DISTINCT ON (inst, database_name) inst, database_name, recovery_model_desc
  FROM cat WHERE captured_at = (SELECT max(captured_at) FROM cat c2 WHERE c2.inst = cat.inst) AND database_id <> 2
), last AS (
  SELECT upper(trim(instance_name)) AS inst, database_name, max(backup_finish) AS last_backup
  FROM backup_history WHERE backup_type = 'D' GROUP BY ALL
)
SELECT d.inst AS instance_name, d.database_name, d.recovery_model_desc, l.last_backup
FROM dbs d LEFT JOIN last l ON l.inst = d.inst AND l.database_name = d.database_name
WHERE l.last_backup IS NULL
