-- Recommended memory and parallelism of each instance.
WITH p AS (SELECT *, upper(trim(instance_name)) AS inst, upper(trim(machine_name)) AS machine FROM instance_properties), c AS (
  SELECT *, physical_memory_mb AS t, ceil(greatest(physical_memory_mb - 16384, 0) / 8192) AS a, count(*) OVER (PARTITION BY machine) AS n
  FROM p WHERE captured_at = (SELECT max(captured_at) FROM p x WHERE x.inst = p.inst)
), r AS (
  SELECT *, CASE WHEN t < 4096 THEN t / 2 ELSE t - 1024 * (1 + a + ceil((t - 8192 * a) / 4096)) END / n AS memory,
    CASE WHEN numa_nodes <> 0 THEN CAST(round_even(least(8.0, cpu_count / numa_nodes), 0) AS INTEGER) END AS dop
  FROM c
)
SELECT inst AS instance_name, CAST(n AS INTEGER) AS instances_on_machine, physical_memory_mb, max_server_memory_mb,
  CAST(round_even(memory, 0) AS BIGINT) AS recommended_memory_mb, max_dop, dop AS recommended_max_dop,
  CASE WHEN dop IS NULL THEN NULL WHEN max_dop = 0 THEN 'unlimited' WHEN max_dop = 1 THEN 'serial'
    WHEN max_dop < dop THEN 'lower' WHEN max_dop > dop THEN 'higher' ELSE 'as recommended' END AS dop_finding
FROM r
