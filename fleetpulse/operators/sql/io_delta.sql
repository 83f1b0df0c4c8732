-- Counter differences between consecutive captures of each file; negative deltas are null.
WITH f AS (
  SELECT DISTINCT ON (upper(trim(instance_name)), database_id, file_id, captured_at)
         upper(trim(instance_name)) AS inst, * FROM file_stats
), w AS (
  SELECT inst, database_id, file_id,
         lag(captured_at) OVER p AS from_capture, captured_at AS to_capture,
         num_of_reads - lag(num_of_reads) OVER p AS reads,
         num_of_writes - lag(num_of_writes) OVER p AS writes,
         io_stall_read_ms - lag(io_stall_read_ms) OVER p AS read_stall_ms,
         io_stall_write_ms - lag(io_stall_write_ms) OVER p AS write_stall_ms,
         num_of_bytes_read - lag(num_of_bytes_read) OVER p AS bytes_read,
         num_of_bytes_written - lag(num_of_bytes_written) OVER p AS bytes_written
  FROM f WINDOW p AS (PARTITION BY inst, database_id, file_id ORDER BY captured_at)
)
SELECT inst AS instance_name, database_id, file_id, from_capture, to_capture,
       CASE WHEN reads >= 0 THEN reads END AS reads, CASE WHEN writes >= 0 THEN writes END AS writes,
       CASE WHEN read_stall_ms >= 0 THEN read_stall_ms END AS read_stall_ms,
       CASE WHEN write_stall_ms >= 0 THEN write_stall_ms END AS write_stall_ms,
       CASE WHEN bytes_read >= 0 THEN bytes_read END AS bytes_read,
       CASE WHEN bytes_written >= 0 THEN bytes_written END AS bytes_written
FROM w WHERE from_capture IS NOT NULL
