-- Per file and capture: size, use, growth and average stall.
WITH f AS (
  SELECT DISTINCT ON (upper(trim(instance_name)), database_id, file_id, captured_at)
         upper(trim(instance_name)) AS inst, * FROM file_stats
)
SELECT inst AS instance_name, database_name, file_id, logical_name, physical_name, captured_at,
       size_pages / 128.0 AS size_mb, used_pages / 128.0 AS used_mb,
       CAST(floor((size_pages - used_pages) / 128.0) AS BIGINT) AS free_mb,
       CASE WHEN used_pages IS NOT NULL AND size_pages <> 0
            THEN printf('%.2f%%', round(CAST(size_pages - used_pages AS DOUBLE) / size_pages, 2) * 100) END AS free_percent,
       growth / 128.0 AS autogrow_mb, is_percent_growth,
       round(io_stall_read_ms / (1.0 + num_of_reads), 1) AS avg_read_stall_ms,
       round(io_stall_write_ms / (1.0 + num_of_writes), 1) AS avg_write_stall_ms
FROM f
