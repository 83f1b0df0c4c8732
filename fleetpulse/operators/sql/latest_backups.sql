-- Per database and type, the last-finishing backup set started in the 7 days to 2027-01-01.
WITH sets AS (
  SELECT backup_set_id, upper(trim(min(instance_name))) AS instance_name, min(database_name) AS database_name,
         min(backup_type) AS backup_type, min(backup_start) AS backup_start, max(backup_finish) AS backup_finish,
         max(backup_size) AS backup_size, max(compressed_size) AS compressed_size
  FROM backup_history GROUP BY backup_set_id
), win AS (
  SELECT * FROM sets
  WHERE backup_start BETWEEN TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 7 DAY AND TIMESTAMP '2027-01-01 00:00:00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY instance_name, database_name, backup_type
                               ORDER BY backup_finish DESC, backup_set_id DESC) AS rn
  FROM win
)
SELECT instance_name, database_name, backup_type, backup_set_id, backup_start, backup_finish,
       backup_size / 1024000.0 AS size_mb, compressed_size / 1024000.0 AS compressed_mb
FROM ranked WHERE rn = 1
