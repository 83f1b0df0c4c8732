-- Least-squares free-space trend per volume (three or more captures) and when it reaches zero.
WITH v AS (
  SELECT DISTINCT ON (upper(trim(machine_name)), volume_name, captured_at)
         upper(trim(machine_name)) AS machine, volume_name, free_bytes, epoch_us(captured_at) / 86400e6 AS day
  FROM disk_volumes WHERE free_bytes IS NOT NULL
), fit AS (
  SELECT machine, volume_name, CAST(count(*) AS INTEGER) AS samples,
         regr_slope(free_bytes, day) AS slope, avg(day) AS middle, avg(free_bytes) AS level
  FROM v GROUP BY ALL HAVING count(*) >= 3
)
SELECT machine AS machine_name, volume_name, samples, slope AS slope_bytes_per_day,
       CASE WHEN slope < 0 AND middle - level / slope < 2932897
            THEN make_timestamp(CAST(round((middle - level / slope) * 86400) AS BIGINT) * 1000000) END AS full_at
FROM fit
