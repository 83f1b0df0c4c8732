-- Instances started less than seven days before their latest capture.
WITH p AS (SELECT *, upper(trim(instance_name)) AS inst FROM instance_properties), u AS (
  SELECT *, (epoch_us(captured_at) - epoch_us(start_time)) // 1000000 AS s FROM p
  WHERE captured_at = (SELECT max(captured_at) FROM p x WHERE x.inst = p.inst)
    AND start_time <= captured_at AND start_time > captured_at - INTERVAL 7 DAY
)
SELECT inst AS instance_name, start_time, captured_at, s AS uptime_seconds,
  printf('%d days %d hours %d minutes %d seconds', s // 86400, s // 3600 % 24, s // 60 % 60, s % 60) AS uptime
FROM u
