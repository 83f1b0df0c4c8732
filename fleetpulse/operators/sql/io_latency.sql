-- Integer latencies and bytes per operation of each file in its instance's latest capture, rated.
WITH f AS (
  SELECT DISTINCT ON (upper(trim(instance_name)), database_id, file_id, captured_at)
         upper(trim(instance_name)) AS inst, * FROM file_stats
), cur AS (
  SELECT * FROM f WHERE captured_at = (SELECT max(captured_at) FROM f f2 WHERE f2.inst = f.inst)
), m AS (
  SELECT *,
    CASE WHEN num_of_reads <> 0 THEN io_stall_read_ms // num_of_reads ELSE 0 END AS read_latency_ms,
    CASE WHEN num_of_writes <> 0 THEN io_stall_write_ms // num_of_writes ELSE 0 END AS write_latency_ms,
    CASE WHEN num_of_reads + num_of_writes <> 0
         THEN (io_stall_read_ms + io_stall_write_ms) // (num_of_reads + num_of_writes) ELSE 0 END AS io_latency_ms,
    CASE WHEN num_of_reads <> 0 THEN num_of_bytes_read // num_of_reads ELSE 0 END AS bytes_per_read,
    CASE WHEN num_of_writes <> 0 THEN num_of_bytes_written // num_of_writes ELSE 0 END AS bytes_per_write
  FROM cur
)
SELECT inst AS instance_name, database_name, file_id, physical_name, read_latency_ms, write_latency_ms,
       io_latency_ms, bytes_per_read, bytes_per_write,
       CASE WHEN num_of_reads = 0 AND num_of_writes = 0 THEN NULL
            WHEN io_latency_ms < 10 THEN 'Excellent' WHEN io_latency_ms < 20 THEN 'Very good'
            WHEN io_latency_ms < 50 THEN 'Good' ELSE 'Poor' END AS rating
FROM m
