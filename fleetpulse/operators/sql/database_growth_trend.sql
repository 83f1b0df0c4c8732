-- Data plus log size of each database at its first and last capture, and the growth per day.
WITH f AS (
  SELECT DISTINCT ON (upper(trim(instance_name)), database_id, file_id, captured_at)
         upper(trim(instance_name)) AS inst, database_id, captured_at, file_type, size_pages FROM file_stats
), s AS (
  SELECT inst, database_id, captured_at,
         coalesce(sum(CASE WHEN file_type = 0 THEN size_pages * 8 / 1024.0 END), 0)
       + coalesce(sum(CASE WHEN file_type = 1 THEN size_pages * 8 / 1024.0 END), 0) AS size_mb
  FROM f GROUP BY ALL
), g AS (
  SELECT inst, database_id, count(*) AS n, min(captured_at) AS first_capture, max(captured_at) AS last_capture,
         arg_min(size_mb, captured_at) AS size_mb_first, arg_max(size_mb, captured_at) AS size_mb_last
  FROM s GROUP BY ALL
)
SELECT inst AS instance_name, database_id, first_capture, last_capture, size_mb_first, size_mb_last,
       size_mb_last - size_mb_first AS growth_mb,
       (size_mb_last - size_mb_first) / ((epoch_us(last_capture) - epoch_us(first_capture)) / 86400e6) AS growth_mb_per_day
FROM g WHERE n >= 2
