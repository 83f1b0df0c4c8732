-- Job-level runs and backup sets in one timeline shape.
WITH runs AS (
  SELECT DISTINCT history_id, upper(trim(instance_name)) AS instance_name, job_id, step_id, step_name, run_status, run_date, run_time, run_duration, message FROM job_history WHERE step_id = 0 AND run_date <> 0
), j AS (
  SELECT upper(trim(instance_name)) AS instance_name, 'job' AS lane, job_id AS label,
         make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                        run_time // 10000, run_time // 100 % 100, run_time % 100) AS start,
         run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100 AS secs
  FROM runs
)
SELECT instance_name, lane, label, start, start + to_seconds(secs) AS "end" FROM j
UNION ALL
SELECT upper(trim(min(instance_name))), 'backup_' || min(backup_type), min(database_name), min(backup_start), max(backup_finish)
FROM backup_history GROUP BY backup_set_id
