-- Latest full, differential and log backup per database of the latest capture, less tempdb, with a status word.
WITH cat AS (
  SELECT *, upper(trim(instance_name)) AS inst FROM database_catalog
), dbs AS (
  SELECT DISTINCT ON (inst, database_name) inst, database_name, recovery_model_desc, create_date
  FROM cat WHERE captured_at = (SELECT max(captured_at) FROM cat c2 WHERE c2.inst = cat.inst) AND database_id <> 2
), last AS (
  SELECT upper(trim(instance_name)) AS inst, database_name,
         max(CASE WHEN backup_type = 'D' THEN backup_finish END) AS last_full,
         max(CASE WHEN backup_type = 'I' THEN backup_finish END) AS last_diff,
         max(CASE WHEN backup_type = 'L' THEN backup_finish END) AS last_log
  FROM backup_history GROUP BY ALL
)
SELECT d.inst AS instance_name, d.database_name, d.recovery_model_desc, l.last_full, l.last_diff, l.last_log,
  CASE
    WHEN l.last_full IS NULL AND d.create_date >= TIMESTAMP '2027-01-01' - INTERVAL 1 DAY THEN 'New database, not backed up yet'
    WHEN NOT coalesce(l.last_full >= TIMESTAMP '2027-01-01' - INTERVAL 24 HOUR, false)
     AND NOT coalesce(l.last_diff >= TIMESTAMP '2027-01-01' - INTERVAL 24 HOUR, false) THEN 'No full or diff backup in the last day'
    WHEN coalesce(upper(trim(d.recovery_model_desc)), '') <> 'SIMPLE'
     AND NOT coalesce(l.last_log >= TIMESTAMP '2027-01-01' - INTERVAL 1 HOUR, false) THEN 'No log backup in the last hour'
    ELSE 'OK' END AS status
FROM dbs d LEFT JOIN last l ON l.inst = d.inst AND l.database_name = d.database_name
