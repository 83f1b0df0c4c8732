-- Job history typed: run start from packed date and time, duration in milliseconds.
SELECT history_id, instance_name, job_id, step_id, run_status,
       CASE WHEN run_date <> 0 THEN make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
            run_time // 10000, run_time // 100 % 100, run_time % 100) END AS run_start,
       CAST((run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100) * 1000 AS BIGINT) AS duration_ms,
       message
FROM job_history
WHERE NOT (history_id IS NULL AND instance_name IS NULL AND job_id IS NULL AND step_id IS NULL AND step_name IS NULL
           AND run_status IS NULL AND run_date IS NULL AND run_time IS NULL AND run_duration IS NULL
           AND message IS NULL AND captured_at IS NULL)
