-- Failed job-level runs with the log lines of their instance from their start to within a second after their end.
WITH h AS (
  SELECT DISTINCT history_id, upper(trim(instance_name)) AS instance_name, job_id, step_id, step_name, run_status, run_date, run_time, run_duration, message
  FROM job_history WHERE run_status = 0 AND step_id = 0 AND run_date <> 0
), r AS (
  SELECT *, make_timestamp(run_date // 10000, run_date // 100 % 100, run_date % 100,
                           run_time // 10000, run_time // 100 % 100, run_time % 100) AS run_start,
         to_seconds(run_duration // 10000 * 3600 + run_duration // 100 % 100 * 60 + run_duration % 100) AS lasted
  FROM h
), l AS (
  SELECT DISTINCT upper(trim(instance_name)) AS inst, log_file, line_no, log_date, process_info, text FROM errorlog_lines
)
SELECT instance_name, job_id, history_id, run_start, run_start + lasted AS run_end, log_file, line_no, log_date, process_info, text
FROM r LEFT JOIN l ON inst = instance_name AND log_date >= run_start AND log_date < run_start + lasted + INTERVAL 1 SECOND
