-- Duplicate, overlapping and unused indexes; every index is compared with all others of its table.
WITH d AS (SELECT *, upper(trim(instance_name)) AS inst FROM database_details), cur AS (
  SELECT * FROM d WHERE captured_at = (SELECT max(captured_at) FROM d x WHERE x.inst = d.inst)
), i AS (
  SELECT inst, db, captured_at, ix.* FROM (SELECT inst, database_name AS db, captured_at, unnest(indexes) AS ix FROM cur)
), c AS (
  SELECT inst, db, p, col.* FROM (
    SELECT inst, database_name AS db, unnest(index_columns) AS col, unnest(range(len(index_columns))) AS p FROM cur)
), k AS (
  SELECT inst, db, coalesce(schema_name, '') AS sch, table_name, index_id,
    list(column_name || ' ' || is_descending ORDER BY p) FILTER (NOT is_included) AS keys,
    coalesce(list_sort(list(DISTINCT column_name) FILTER (is_included)), []) AS inc
  FROM c GROUP BY ALL
), ik AS (
  SELECT i.*, k.keys, k.inc FROM i JOIN k ON k.inst = i.inst AND k.db = i.db AND k.sch = coalesce(i.schema_name, '')
    AND k.table_name = i.table_name AND k.index_id = i.index_id
  WHERE i.index_type IN ('CLUSTERED', 'NONCLUSTERED') AND len(k.keys) > 0
), pairs AS (
  SELECT a.*, b.index_name AS other, a.keys = b.keys AND a.inc = b.inc AS same
  FROM ik a JOIN ik b ON b.inst = a.inst AND b.db = a.db AND coalesce(b.schema_name, '') = coalesce(a.schema_name, '')
    AND b.table_name = a.table_name AND b.is_filtered = a.is_filtered AND b.index_id <> a.index_id
  WHERE a.keys[:least(len(a.keys), len(b.keys))] = b.keys[:least(len(a.keys), len(b.keys))]
), found AS (
  SELECT inst, db, schema_name, table_name, index_id, index_name, CASE WHEN same THEN 'duplicate' ELSE 'overlapping' END AS finding,
    list_sort(list(DISTINCT other)) AS related_indexes, any_value(used_pages) AS pages
  FROM pairs GROUP BY inst, db, schema_name, table_name, index_id, index_name, same
  UNION ALL
  SELECT inst, db, schema_name, table_name, index_id, index_name, 'unused', CAST([] AS VARCHAR[]), used_pages
  FROM i WHERE user_seeks = 0 AND user_scans = 0 AND user_lookups = 0 AND index_type NOT IN ('HEAP', 'CLUSTERED COLUMNSTORE')
    AND captured_at - INTERVAL 7 DAY >= (SELECT max(start_time) FROM instance_properties p WHERE upper(trim(p.instance_name)) = i.inst)
)
SELECT inst AS instance_name, db AS database_name, schema_name, table_name, index_id, index_name, finding, related_indexes,
  pages * 8 / 1024 AS size_mb
FROM found
