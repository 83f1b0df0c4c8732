-- Enabled jobs whose latest step-0 run failed, or whose catalog rows all lack an operator.
WITH pick AS (
  SELECT *, upper(trim(instance_name)) AS inst,
         row_number() OVER (PARTITION BY upper(trim(instance_name)), job_id
           ORDER BY date_modified DESC NULLS LAST, job_name DESC NULLS LAST, owner_name DESC NULLS LAST,
                    operator_name DESC NULLS LAST, enabled DESC NULLS LAST, category_name DESC NULLS LAST,
                    notify_level_email DESC NULLS LAST) AS pick_rn
  FROM job_catalog
), jobs AS (
  SELECT p.inst, p.job_id, p.job_name,
         (SELECT bool_and(coalesce(trim(c.operator_name) = '', true)) FROM job_catalog c
          WHERE upper(trim(c.instance_name)) = p.inst AND c.job_id = p.job_id) AS no_operator
  FROM pick p WHERE pick_rn = 1
), enabled AS (
  SELECT DISTINCT upper(trim(instance_name)) AS inst, job_id FROM job_catalog WHERE enabled = 1
), runs AS (
  SELECT upper(trim(instance_name)) AS inst, job_id, run_status,
         row_number() OVER (PARTITION BY upper(trim(instance_name)), job_id
                            ORDER BY run_date DESC, run_time DESC, history_id DESC) AS rn
  FROM job_history WHERE step_id = 0 AND run_date <> 0
)
SELECT j.inst AS instance_name, j.job_id, j.job_name, 'last_run_failed' AS finding
FROM jobs j JOIN enabled USING (inst, job_id) JOIN runs r ON r.inst = j.inst AND r.job_id = j.job_id AND r.rn = 1
WHERE r.run_status = 0
UNION ALL
SELECT j.inst, j.job_id, j.job_name, 'no_operator'
FROM jobs j JOIN enabled USING (inst, job_id)
WHERE j.no_operator
