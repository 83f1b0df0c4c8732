-- One row per job: attributes from its latest-modified catalog row, latest step-0 run, next run.
WITH pick AS (
  SELECT *, upper(trim(instance_name)) AS inst,
         row_number() OVER (PARTITION BY upper(trim(instance_name)), job_id
           ORDER BY date_modified DESC NULLS LAST, job_name DESC NULLS LAST, owner_name DESC NULLS LAST,
                    operator_name DESC NULLS LAST, enabled DESC NULLS LAST, category_name DESC NULLS LAST,
                    notify_level_email DESC NULLS LAST) AS pick_rn
  FROM job_catalog
), jobs AS (
  SELECT p.inst, p.job_id, p.job_name, p.owner_name, p.operator_name, p.enabled,
         (SELECT min(make_timestamp(c.next_run_date // 10000, c.next_run_date // 100 % 100, c.next_run_date % 100,
                 c.next_run_time // 10000, c.next_run_time // 100 % 100, c.next_run_time % 100))
          FROM job_catalog c WHERE upper(trim(c.instance_name)) = p.inst AND c.job_id = p.job_id AND c.next_run_date <> 0) AS next_run
  FROM pick p WHERE pick_rn = 1
), runs AS (
  SELECT upper(trim(instance_name)) AS inst, job_id, run_date, run_time, run_status,
         row_number() OVER (PARTITION BY upper(trim(instance_name)), job_id
                            ORDER BY run_date DESC, run_time DESC, history_id DESC) AS rn
  FROM job_history WHERE step_id = 0 AND run_date <> 0
)
SELECT j.inst AS instance_name, j.job_id, j.job_name, j.owner_name, j.operator_name, j.enabled,
       make_timestamp(r.run_date // 10000, r.run_date // 100 % 100, r.run_date % 100,
                      r.run_time // 10000, r.run_time // 100 % 100, r.run_time % 100) AS last_run,
       r.run_status AS last_status, j.next_run
FROM jobs j LEFT JOIN runs r ON r.inst = j.inst AND r.job_id = j.job_id AND r.rn = 1
WHERE lower(j.job_name) <> 'syspolicy_purge_history'
