-- Fixed and removable volumes of each machine's latest capture day, marked when a database file path starts with the volume name.
WITH v AS (
  SELECT *, upper(trim(machine_name)) AS machine, date_trunc('day', captured_at) AS capture_day FROM disk_volumes
), cur AS (
  SELECT * FROM v WHERE capture_day = (SELECT max(capture_day) FROM v v2 WHERE v2.machine = v.machine)
    AND drive_type IN (2, 3) AND NOT starts_with(volume_name, '\\')
), paths AS (
  SELECT DISTINCT upper(trim(split_part(instance_name, '\', 1))) AS machine, upper(physical_name) AS path
  FROM file_stats WHERE physical_name IS NOT NULL
)
SELECT machine_name, volume_name, label, capacity_bytes, free_bytes,
       round(100.0 * free_bytes / capacity_bytes, 2) AS percent_free, file_system, block_size,
       EXISTS (SELECT 1 FROM paths p WHERE p.machine = cur.machine AND starts_with(p.path, upper(cur.volume_name))) AS has_database_files
FROM cur
