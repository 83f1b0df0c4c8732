-- Jobs with at least three distinct failed job-level runs.
WITH f AS (
  SELECT upper(trim(instance_name)) AS inst, job_id, count(DISTINCT history_id) AS failures,
         max(CASE WHEN run_date <> 0 THEN make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
             run_time // 10000, run_time // 100 % 100, run_time % 100) END) AS last_failure
  FROM job_history WHERE step_id = 0 AND run_status = 0 GROUP BY ALL
), n AS (
  SELECT upper(trim(instance_name)) AS inst, job_id, max(job_name) AS job_name FROM job_catalog GROUP BY ALL
)
SELECT f.inst AS instance_name, f.job_id, n.job_name, f.failures, f.last_failure
FROM f LEFT JOIN n ON n.inst = f.inst AND n.job_id = f.job_id
WHERE f.failures >= 3
