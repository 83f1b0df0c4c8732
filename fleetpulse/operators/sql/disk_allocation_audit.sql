-- NTFS volumes of each machine's latest capture day: SQL disk mark and 64 KB allocation unit off the system drive.
WITH v AS (
  SELECT *, upper(trim(machine_name)) AS machine, date_trunc('day', captured_at) AS capture_day FROM disk_volumes
), cur AS (
  SELECT * FROM v WHERE capture_day = (SELECT max(capture_day) FROM v v2 WHERE v2.machine = v.machine)
    AND NOT starts_with(volume_name, '\\') AND upper(trim(file_system)) = 'NTFS'
), paths AS (
  SELECT DISTINCT upper(trim(split_part(instance_name, '\', 1))) AS machine, upper(physical_name) AS path
  FROM file_stats WHERE physical_name IS NOT NULL
)
SELECT machine_name, volume_name, label, block_size,
       EXISTS (SELECT 1 FROM paths p WHERE p.machine = cur.machine AND starts_with(p.path, upper(cur.volume_name))) AS is_sql_disk,
       coalesce(block_size = 65536 AND upper(volume_name) <> 'C:\', false) AS is_best_practice
FROM cur
