-- Files of planned restores beside the files they replace, and the volume that holds them.
WITH f0 AS (SELECT *, upper(trim(instance_name)) AS inst FROM file_stats), f AS (
  SELECT DISTINCT inst, database_name AS db, database_id, file_id, upper(rtrim(logical_name)) AS logical, physical_name AS file, size_pages * 8 / 1024 AS mb
  FROM f0 WHERE captured_at = (SELECT max(captured_at) FROM f0 x WHERE x.inst = f0.inst)
), r AS (SELECT * FROM restore_requests WHERE last_restore_type IS NULL), src AS (
  SELECT request_id, f.* FROM r JOIN f ON f.inst = upper(trim(source_instance)) AND f.db = source_database
), dst AS (
  SELECT request_id, f.* FROM r JOIN f ON f.inst = upper(trim(target_instance)) AND f.db = target_database
), j AS (
  SELECT coalesce(s.request_id, t.request_id) AS request_id, s.file AS source_file, t.file AS target_file,
    CASE WHEN t.file IS NULL THEN 'Only on Source' WHEN s.file IS NULL THEN 'Only on Destination' ELSE 'Source and Destination' END AS file_location,
    coalesce(s.mb, 0) AS source_mb, coalesce(t.mb, 0) AS target_mb
  FROM src s FULL JOIN dst t ON t.request_id = s.request_id AND t.logical = s.logical
), v0 AS (SELECT *, upper(trim(machine_name)) AS machine, date_trunc('day', captured_at) AS day FROM disk_volumes), v AS (
  SELECT DISTINCT machine, volume_name FROM v0 WHERE day = (SELECT max(day) FROM v0 x WHERE x.machine = v0.machine)
)
SELECT j.request_id, source_file, target_file, file_location, source_mb, target_mb, source_mb - target_mb AS difference_mb,
  (SELECT max_by(volume_name, len(rtrim(volume_name))) FROM v WHERE v.machine = upper(trim(split_part(r.target_instance, '\', 1)))
    AND starts_with(upper(coalesce(target_file, source_file)), upper(rtrim(volume_name)))) AS mount_point
FROM j JOIN r ON r.request_id = j.request_id
