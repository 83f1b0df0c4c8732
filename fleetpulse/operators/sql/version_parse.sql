-- Distinct instance versions split into four integer parts with the product name.
WITH d AS (
  SELECT DISTINCT upper(trim(instance_name)) AS instance_name, server_version FROM database_catalog
), p AS (
  SELECT *, string_split(server_version, '.') AS parts FROM d
), q AS (
  SELECT instance_name, server_version,
         TRY_CAST(CASE WHEN len(parts) > 0 THEN parts[1] END AS INTEGER) AS major,
         TRY_CAST(CASE WHEN len(parts) > 1 THEN parts[2] END AS INTEGER) AS minor,
         TRY_CAST(CASE WHEN len(parts) > 2 THEN parts[3] END AS INTEGER) AS build,
         TRY_CAST(CASE WHEN len(parts) > 3 THEN parts[4] END AS INTEGER) AS revision
  FROM p
)
SELECT *, CASE WHEN major = 9 THEN '2005' WHEN major = 10 AND minor = 50 THEN '2008 R2' WHEN major = 10 THEN '2008'
               WHEN major = 11 THEN '2012' WHEN major = 12 THEN '2014' WHEN major = 13 THEN '2016'
               WHEN major = 14 THEN '2017' WHEN major = 15 THEN '2019' WHEN major = 16 THEN '2022' END AS version_name
FROM q
