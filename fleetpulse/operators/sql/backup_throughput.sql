-- Full-backup speed per database from its non-copy-only backup sets.
WITH sets AS (
  SELECT backup_set_id, upper(trim(min(instance_name))) AS inst, min(database_name) AS database_name,
         min(backup_type) AS backup_type, min(backup_start) AS s, max(backup_finish) AS f, max(backup_size) AS size
  FROM backup_history WHERE NOT is_copy_only GROUP BY backup_set_id
), r AS (
  SELECT *, size / 1048576.0 AS mb, (epoch_us(f) - epoch_us(s)) / 1e6 AS seconds FROM sets WHERE backup_type = 'D'
), r2 AS (
  SELECT *, CASE WHEN seconds = 0 THEN mb ELSE mb / seconds END AS rate FROM r
)
SELECT inst AS instance_name, database_name, avg(rate) AS avg_mbps, min(rate) AS min_mbps, max(rate) AS max_mbps,
       avg(mb) AS avg_size_mb, avg(seconds) AS avg_seconds, min(s) AS first_backup, max(f) AS last_backup,
       count(*) AS backups
FROM r2 GROUP BY inst, database_name
