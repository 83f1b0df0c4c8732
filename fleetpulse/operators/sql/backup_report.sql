-- The database inventory with environments and boundary-counted days and hours since each backup, in report order.
WITH dc AS (
  SELECT *, upper(trim(instance_name)) AS inst FROM database_catalog
), dbs AS (
  SELECT DISTINCT ON (inst, database_id) * FROM dc
  WHERE captured_at = (SELECT max(captured_at) FROM dc d2 WHERE d2.inst = dc.inst) AND database_id >= 5
), f AS (
  SELECT DISTINCT ON (upper(trim(instance_name)), database_id, file_id, captured_at)
         upper(trim(instance_name)) AS inst, database_id, file_id, captured_at, file_type, size_pages FROM file_stats
), fc AS (
  SELECT * FROM f WHERE captured_at = (SELECT max(captured_at) FROM f f2 WHERE f2.inst = f.inst)
), sizes AS (
  SELECT inst, database_id,
         sum(CASE WHEN file_type = 0 THEN size_pages * 8 / 1024.0 END) AS rows_mb,
         sum(CASE WHEN file_type = 1 THEN size_pages * 8 / 1024.0 END) AS log_mb,
         sum(CASE WHEN file_type = 2 THEN size_pages * 8 / 1024.0 END) AS stream_mb
  FROM fc GROUP BY ALL
), sets AS (
  SELECT backup_set_id, upper(trim(min(instance_name))) AS inst, min(database_name) AS database_name,
         min(backup_type) AS backup_type, min(backup_start) AS s, max(backup_finish) AS f,
         max(backup_size) AS size, max(compressed_size) AS csize
  FROM backup_history GROUP BY backup_set_id
), last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY inst, database_name, backup_type ORDER BY f DESC, backup_set_id DESC) AS rn
    FROM sets WHERE s BETWEEN TIMESTAMP '2027-01-01' - INTERVAL 7 DAY AND TIMESTAMP '2027-01-01') WHERE rn = 1
), inv AS (
SELECT d.inst AS instance_name, d.database_id, d.database_name, d.server_version, d.server_edition, d.state_desc,
       d.recovery_model_desc, d.owner_name, d.compatibility_level, d.create_date, z.rows_mb, z.log_mb, z.stream_mb,
       fu.f AS last_full, fu.size / 1024000.0 AS full_size_mb, fu.csize / 1024000.0 AS full_compressed_mb,
       di.f AS last_diff, di.size / 1024000.0 AS diff_size_mb, di.csize / 1024000.0 AS diff_compressed_mb,
       lg.f AS last_log, coalesce(d.ag_replica_role, 'NA') AS ag_role, 'Not Configured' AS log_shipping,
       d.captured_at AS inventory_date
FROM dbs d
LEFT JOIN sizes z ON z.inst = d.inst AND z.database_id = d.database_id
LEFT JOIN last fu ON fu.inst = d.inst AND fu.database_name = d.database_name AND fu.backup_type = 'D'
LEFT JOIN last di ON di.inst = d.inst AND di.database_name = d.database_name AND di.backup_type = 'I'
LEFT JOIN last lg ON lg.inst = d.inst AND lg.database_name = d.database_name AND lg.backup_type = 'L'

)
SELECT s.environment, i.instance_name, i.database_name, i.recovery_model_desc,
       i.last_full, date_diff('day', i.last_full, i.inventory_date) AS days_since_full,
       i.last_diff, date_diff('day', i.last_diff, i.inventory_date) AS days_since_diff,
       i.last_log, date_diff('hour', i.last_log, i.inventory_date) AS hours_since_log,
       i.ag_role, i.inventory_date, i.create_date, i.state_desc, i.log_shipping
FROM inv i JOIN server_registry s ON upper(trim(s.instance_name)) = i.instance_name
WHERE coalesce(upper(trim(i.ag_role)), '') <> 'SECONDARY' AND upper(trim(i.state_desc)) <> 'RESTORING'
ORDER BY s.environment COLLATE "C" ASC NULLS FIRST, i.instance_name COLLATE "C" ASC NULLS FIRST,
         i.recovery_model_desc COLLATE "C" DESC NULLS LAST, i.database_name COLLATE "C" ASC NULLS FIRST
