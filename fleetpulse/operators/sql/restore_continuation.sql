-- The further backups of each standby database, found request by request.
WITH s AS (
  SELECT backup_set_id, upper(trim(min(instance_name))) AS inst, min(database_name) AS db, min(backup_type) AS t, min(backup_start) AS st,
    max(backup_finish) AS fin, min(first_lsn) AS f, max(last_lsn) AS l, max(database_backup_lsn) AS base
  FROM backup_history WHERE NOT is_copy_only GROUP BY backup_set_id
), r AS (
  SELECT *, coalesce(restore_time, (SELECT max(fin) FROM s WHERE s.inst = upper(trim(source_instance)) AND s.db = source_database)) AS target
  FROM restore_requests WHERE last_restore_type IS NOT NULL AND redo_start_lsn IS NOT NULL
), x AS (
  SELECT r.*, s.* FROM r JOIN s ON s.inst = upper(trim(r.source_instance)) AND s.db = r.source_database
), d AS (
  SELECT request_id, max(l) AS l, max_by(backup_set_id, (l, backup_set_id)) AS id FROM x
  WHERE t = 'I' AND last_restore_type <> 'L' AND st <= target AND base = differential_base_lsn AND l > redo_start_lsn GROUP BY request_id
), logs AS (
  SELECT x.*, d.id AS did FROM x LEFT JOIN d USING (request_id) WHERE t = 'L' AND f <> x.l AND x.l > coalesce(d.l, redo_start_lsn)
), cut AS (SELECT request_id, min(l) AS stop FROM logs WHERE fin >= target GROUP BY request_id), steps AS (
  SELECT request_id, backup_set_id AS id, row_number() OVER (PARTITION BY request_id ORDER BY l, f, backup_set_id) + CASE WHEN did IS NULL THEN 0 ELSE 1 END AS step
  FROM logs LEFT JOIN cut USING (request_id) WHERE stop IS NULL OR l <= stop
  UNION ALL SELECT request_id, id, 1 FROM d
)
SELECT DISTINCT r.request_id, upper(trim(r.target_instance)) AS instance_name, r.target_database AS database_name, CAST(step AS INTEGER) AS step,
  s.backup_set_id, s.t AS backup_type, h.physical_device_name, s.f AS first_lsn, s.l AS last_lsn
FROM steps JOIN restore_requests r USING (request_id) JOIN s ON s.backup_set_id = steps.id
JOIN backup_history h ON h.backup_set_id = s.backup_set_id AND NOT h.is_copy_only
