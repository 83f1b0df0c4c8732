-- One row per machine and SQL service (names folded), one column per capture day in ascending
-- order holding the greatest state listed that day, '0' when the service was not listed.
SELECT machine_name, service_name, COALESCE(COLUMNS(* EXCLUDE (machine_name, service_name)), '0')
FROM (
  PIVOT (
    SELECT upper(trim(machine_name)) AS machine_name, upper(trim(service_name)) AS service_name,
           strftime(date_trunc('day', captured_at), '%Y-%m-%d') AS capture, coalesce(state, '0') AS st
    FROM service_states WHERE lower(display_name) LIKE '%sql%'
  ) ON capture USING max(st) GROUP BY machine_name, service_name
)
