-- Databases whose last good check is a week old or more at their instance's latest capture.
WITH d AS (SELECT *, upper(trim(instance_name)) AS inst, list_max(last_known_good) AS good FROM database_details), c AS (
  SELECT *, CASE WHEN good <> TIMESTAMP '1900-01-01' THEN good END AS last_good FROM d
  WHERE captured_at = (SELECT max(captured_at) FROM d x WHERE x.inst = d.inst) AND lower(database_name) <> 'tempdb' AND coalesce(is_accessible, true)
), a AS (SELECT *, CAST((epoch_us(captured_at) - epoch_us(last_good)) // 86400000000 AS INTEGER) AS days FROM c)
SELECT inst AS instance_name, database_name, create_date, last_good, days AS days_since_good,
  CASE WHEN create_date > captured_at - INTERVAL 7 DAY THEN 'New database, not checked yet' ELSE 'CheckDB should be performed' END AS status,
  NOT (create_version < 611 AND check_flags = 0) AS data_purity_enabled, captured_at
FROM a WHERE days IS NULL OR days >= 7
