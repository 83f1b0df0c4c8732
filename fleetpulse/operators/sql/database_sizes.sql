-- MB per database and capture by file type; a type without files is null.
WITH f AS (
  SELECT DISTINCT ON (upper(trim(instance_name)), database_id, file_id, captured_at)
         upper(trim(instance_name)) AS inst, database_id, file_id, captured_at, file_type, size_pages, database_name
  FROM file_stats
)
SELECT inst AS instance_name, database_id, captured_at, max(database_name) AS database_name,
       sum(CASE WHEN file_type = 0 THEN size_pages * 8 / 1024.0 END) AS rows_mb,
       sum(CASE WHEN file_type = 1 THEN size_pages * 8 / 1024.0 END) AS log_mb,
       sum(CASE WHEN file_type = 2 THEN size_pages * 8 / 1024.0 END) AS stream_mb
FROM f GROUP BY inst, database_id, captured_at
