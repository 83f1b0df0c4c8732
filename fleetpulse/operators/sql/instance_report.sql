-- Instances with the environments their machine is registered with, in reading order.
WITH p AS (SELECT *, upper(trim(instance_name)) AS inst FROM instance_properties)
SELECT r.environment, p.instance_name, p.product_version, date_trunc('minute', p.start_time + INTERVAL 30 SECOND) AS up_since
FROM p JOIN server_registry r ON upper(trim(r.machine_name)) = upper(trim(p.machine_name))
WHERE p.captured_at = (SELECT max(captured_at) FROM p x WHERE x.inst = p.inst)
ORDER BY r.environment NULLS FIRST, p.instance_name
