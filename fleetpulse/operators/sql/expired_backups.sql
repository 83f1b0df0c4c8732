-- Backup files whose latest write is more than 30 days before 2027-01-01.
SELECT upper(trim(instance_name)) AS instance_name, physical_device_name, max(backup_finish) AS last_written,
       count(DISTINCT backup_set_id) AS backup_sets
FROM backup_history
GROUP BY ALL
HAVING max(backup_finish) < TIMESTAMP '2027-01-01' - INTERVAL 30 DAY
