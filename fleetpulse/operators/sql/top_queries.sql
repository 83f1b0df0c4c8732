-- The 20 costliest query hashes of each instance by each measure, with all their statements.
WITH p AS (SELECT *, upper(trim(instance_name)) AS inst FROM instance_properties),
s AS (
  SELECT inst, unnest(statements, recursive := true) FROM p WHERE captured_at = (SELECT max(captured_at) FROM p x WHERE x.inst = p.inst)
), m AS (
  SELECT *, 'duration' AS metric, total_elapsed_us AS v FROM s UNION ALL SELECT *, 'frequency', execution_count FROM s
  UNION ALL SELECT *, 'io', total_logical_reads + total_logical_writes FROM s UNION ALL SELECT *, 'cpu', total_cpu_us FROM s
), t AS (
  SELECT inst, metric, query_hash, sum(v) AS total, row_number() OVER (PARTITION BY inst, metric ORDER BY sum(v) DESC, query_hash) AS r
  FROM m WHERE replace(substr(query_hash, 3), '0', '') <> '' GROUP BY inst, metric, query_hash
)
SELECT m.inst AS instance_name, m.metric, CAST(t.r AS INTEGER) AS rank, m.query_hash, CAST(t.total AS BIGINT) AS query_total, m.database_name,
  m.statement_text, m.execution_count, m.v AS statement_total
FROM m JOIN t ON t.inst = m.inst AND t.metric = m.metric AND t.query_hash = m.query_hash AND t.r <= 20
