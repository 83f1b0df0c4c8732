-- User databases of the latest capture failing the owner, collation, compatibility or pseudo-simple checks.
WITH dc AS (
  SELECT *, upper(trim(instance_name)) AS inst FROM database_catalog
), cur AS (
  SELECT DISTINCT ON (inst, database_id) * FROM dc
  WHERE captured_at = (SELECT max(captured_at) FROM dc d2 WHERE d2.inst = dc.inst) AND database_id >= 5
), c AS (
  SELECT *, TRY_CAST(string_split(trim(server_version), '.')[1] AS INTEGER) AS major,
         database_guid IN (SELECT database_guid FROM backup_history WHERE backup_type IN ('D', 'L') AND database_guid IS NOT NULL) AS has_backup
  FROM cur
)
SELECT inst AS instance_name, database_name, 'owner' AS check_name, owner_name AS actual, 'sa' AS expected
FROM c WHERE owner_name IS NULL OR lower(owner_name) <> 'sa'
UNION ALL
SELECT inst, database_name, 'collation', collation_name, server_collation FROM c WHERE collation_name <> server_collation
UNION ALL
SELECT inst, database_name, 'compatibility', CAST(compatibility_level AS VARCHAR), CAST(major * 10 AS VARCHAR)
FROM c WHERE compatibility_level <> major * 10
UNION ALL
SELECT inst, database_name, 'pseudo_simple', 'FULL without a full or log backup', 'FULL with a full or log backup'
FROM c WHERE upper(trim(recovery_model_desc)) = 'FULL' AND NOT coalesce(has_backup, false)
