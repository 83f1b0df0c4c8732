-- The restore plan rewritten for a new server: each database renamed with the suffix _restored
-- and the leading backup share \\bkp07.fleet.internal\sqlbackup\ (any case) replaced by
-- \\restore.fleet.internal\sqlbackup\; other paths stay as they are.
WITH sets AS (
  SELECT backup_set_id, upper(trim(min(instance_name))) AS inst, min(database_name) AS database_name,
         min(backup_type) AS backup_type, min(backup_start) AS start, max(backup_finish) AS finish,
         min(first_lsn) AS first_lsn, max(last_lsn) AS last_lsn, max(checkpoint_lsn) AS checkpoint_lsn,
         max(database_backup_lsn) AS base_lsn, list_distinct(list(physical_device_name)) AS files
  FROM backup_history WHERE NOT is_copy_only GROUP BY backup_set_id
), t AS (
  SELECT s.*, max(finish) OVER (PARTITION BY inst, database_name) AS target FROM sets s
), full_b AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY inst, database_name ORDER BY last_lsn DESC, backup_set_id DESC) AS rn
                 FROM t WHERE backup_type = 'D' AND start <= target) WHERE rn = 1
), diff AS (
  SELECT * FROM (SELECT t.*, row_number() OVER (PARTITION BY t.inst, t.database_name ORDER BY t.last_lsn DESC, t.backup_set_id DESC) AS rn
                 FROM t JOIN full_b f ON f.inst = t.inst AND f.database_name = t.database_name
                 WHERE t.backup_type = 'I' AND t.start <= t.target AND t.base_lsn = f.checkpoint_lsn) WHERE rn = 1
), base AS (
  SELECT f.inst, f.database_name, coalesce(d.last_lsn, f.last_lsn) AS base_last, d.backup_set_id IS NOT NULL AS has_diff
  FROM full_b f LEFT JOIN diff d ON d.inst = f.inst AND d.database_name = f.database_name
), cand AS (
  SELECT t.*, b.has_diff FROM t JOIN base b ON b.inst = t.inst AND b.database_name = t.database_name
  WHERE t.backup_type = 'L' AND t.first_lsn <> t.last_lsn AND t.last_lsn > b.base_last
), cut AS (
  SELECT inst, database_name, min(last_lsn) AS cutoff FROM cand WHERE finish >= target GROUP BY ALL
), logs AS (
  SELECT c.*, row_number() OVER (PARTITION BY c.inst, c.database_name ORDER BY c.last_lsn, c.first_lsn, c.backup_set_id)
              + CASE WHEN c.has_diff THEN 2 ELSE 1 END AS step
  FROM cand c LEFT JOIN cut ON cut.inst = c.inst AND cut.database_name = c.database_name
  WHERE cut.cutoff IS NULL OR c.last_lsn <= cut.cutoff
), chosen AS (
  SELECT inst, database_name, 1 AS step, backup_set_id, backup_type, files, first_lsn, last_lsn FROM full_b
  UNION ALL SELECT inst, database_name, 2, backup_set_id, backup_type, files, first_lsn, last_lsn FROM diff
  UNION ALL SELECT inst, database_name, step, backup_set_id, backup_type, files, first_lsn, last_lsn FROM logs
), plan AS (
  SELECT inst AS instance_name, database_name, backup_set_id, unnest(files) AS physical_device_name FROM chosen
)
SELECT instance_name, database_name, backup_set_id, physical_device_name,
       database_name || '_restored' AS new_database_name,
       CASE WHEN lower(substr(physical_device_name, 1, 33)) = lower('\\bkp07.fleet.internal\sqlbackup\')
            THEN '\\restore.fleet.internal\sqlbackup\' || substr(physical_device_name, 34)
            ELSE physical_device_name END AS new_path
FROM plan
