-- One row per backup set (copy-only excluded): earliest start, latest finish, sorted distinct files.
SELECT backup_set_id, min(instance_name) AS instance_name, min(database_name) AS database_name,
       min(backup_type) AS backup_type, min(backup_start) AS start, max(backup_finish) AS finish,
       list_sort(list_distinct(list(physical_device_name))) AS files,
       CAST(count(DISTINCT physical_device_name) AS INTEGER) AS stripes,
       max(backup_size) AS backup_size, max(compressed_size) AS compressed_size,
       CASE WHEN max(compressed_size) <> 0 THEN max(backup_size) / max(compressed_size) END AS compression_ratio,
       min(first_lsn) AS first_lsn, max(last_lsn) AS last_lsn
FROM backup_history
WHERE NOT is_copy_only
GROUP BY backup_set_id
