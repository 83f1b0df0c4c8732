-- Tables that share column names with other tables of their database.
WITH d AS (SELECT *, upper(trim(instance_name)) AS inst FROM database_details), c AS (
  SELECT DISTINCT inst, db, coalesce(schema_name, '') AS k, schema_name, table_name, column_name FROM (
    SELECT inst, database_name AS db, unnest(index_columns, recursive := true) FROM d
    WHERE captured_at = (SELECT max(captured_at) FROM d x WHERE x.inst = d.inst)
  ) WHERE table_name IS NOT NULL AND column_name IS NOT NULL
), n AS (SELECT inst, db, k, table_name, count(*) AS n FROM c GROUP BY ALL)
SELECT a.inst AS instance_name, a.db AS database_name, a.schema_name, a.table_name, CAST(any_value(n.n) AS INTEGER) AS column_count,
  b.schema_name AS matching_schema_name, b.table_name AS matching_table_name, CAST(count(*) AS INTEGER) AS matching_column_count,
  CAST(100 * count(*) // any_value(n.n) AS INTEGER) AS match_percent
FROM c a JOIN c b ON b.inst = a.inst AND b.db = a.db AND b.column_name = a.column_name AND b.table_name <> a.table_name
JOIN n ON n.inst = a.inst AND n.db = a.db AND n.k = a.k AND n.table_name = a.table_name
GROUP BY a.inst, a.db, a.schema_name, a.table_name, b.schema_name, b.table_name
