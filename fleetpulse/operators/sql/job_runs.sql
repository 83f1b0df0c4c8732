-- Job-level runs, one per history id, decoded.
WITH h AS (
  SELECT DISTINCT history_id, upper(trim(instance_name)) AS instance_name, job_id, step_id, step_name, run_status, run_date, run_time, run_duration, message FROM job_history
), r AS (
  SELECT *, make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                           run_time // 10000, run_time // 100 % 100, run_time % 100) AS run_start,
         CAST(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS BIGINT) AS duration_seconds
  FROM h WHERE run_date <> 0 AND step_id = 0
)
SELECT history_id, instance_name, job_id, step_id, step_name,
       CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
                       WHEN 3 THEN 'Canceled' WHEN 4 THEN 'In Progress' END AS status,
       run_start, duration_seconds, run_start + to_seconds(duration_seconds) AS run_end
FROM r
