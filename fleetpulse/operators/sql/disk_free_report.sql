-- Volumes below 25 percent free in each machine's latest capture day, banded.
WITH v AS (
  SELECT *, upper(trim(machine_name)) AS machine, date_trunc('day', captured_at) AS capture_day FROM disk_volumes
), latest AS (
  SELECT machine, max(capture_day) AS capture_day FROM v GROUP BY machine
), cur AS (
  SELECT v.*, 100.0 * free_bytes / capacity_bytes AS percent_free
  FROM v JOIN latest USING (machine, capture_day)
  WHERE free_bytes IS NOT NULL AND capacity_bytes <> 0
)
SELECT machine_name, volume_name, label, capacity_bytes, free_bytes, percent_free,
       CASE WHEN percent_free < 5 THEN 'under 5' WHEN percent_free < 10 THEN 'under 10'
            WHEN percent_free < 20 THEN 'under 20' ELSE 'under threshold' END AS band,
       captured_at
FROM cur
WHERE percent_free < 25
