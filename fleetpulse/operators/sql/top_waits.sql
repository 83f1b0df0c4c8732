-- Waits by share of the instance's wait time, down to the one that crosses 95 percent.
WITH p AS (SELECT *, upper(trim(instance_name)) AS inst FROM instance_properties),
w AS (
  SELECT inst, unnest(waits, recursive := true) FROM p WHERE captured_at = (SELECT max(captured_at) FROM p x WHERE x.inst = p.inst)
), kept AS (
  SELECT * FROM w WHERE waiting_tasks_count > 0 AND coalesce(is_ignorable, false) = false
), ranked AS (
  SELECT k.*, (SELECT sum(wait_time_ms) FROM kept x WHERE x.inst = k.inst) AS total,
    coalesce((SELECT sum(wait_time_ms) FROM kept x WHERE x.inst = k.inst
      AND (x.wait_time_ms > k.wait_time_ms OR (x.wait_time_ms = k.wait_time_ms AND x.wait_type < k.wait_type))), 0) AS larger
  FROM kept k
)
SELECT inst AS instance_name, wait_type, category, waiting_tasks_count, wait_time_ms / 1000 AS wait_seconds,
  wait_time_ms / 1000 - signal_wait_time_ms / 1000 AS resource_seconds, signal_wait_time_ms / 1000 AS signal_seconds,
  CAST(100 * wait_time_ms / total AS DOUBLE) AS percentage, wait_time_ms / 1000 / waiting_tasks_count AS average_wait_seconds
FROM ranked WHERE total > 0 AND larger * 100 < total * 95
