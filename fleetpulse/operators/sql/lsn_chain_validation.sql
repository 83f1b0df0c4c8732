-- Whether each database's restore chain (as chosen for the latest restore) is complete and unbroken.
WITH sets AS (
  SELECT backup_set_id, upper(trim(min(instance_name))) AS inst, min(database_name) AS database_name,
         min(database_guid) AS guid, min(backup_type) AS backup_type, max(backup_finish) AS finish,
         min(first_lsn) AS first_lsn, max(last_lsn) AS last_lsn, max(checkpoint_lsn) AS checkpoint_lsn,
         max(database_backup_lsn) AS base_lsn, min(fork_guid) AS fork_guid
  FROM backup_history WHERE NOT is_copy_only GROUP BY backup_set_id
), cur AS (
  SELECT inst, database_name, arg_max(guid, (finish, backup_set_id)) AS guid FROM sets GROUP BY ALL
), anchor AS (
  SELECT s.* FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.inst, s.database_name ORDER BY last_lsn DESC, finish DESC, backup_set_id DESC) AS rn
    FROM sets s JOIN cur c ON c.inst = s.inst AND c.database_name = s.database_name AND c.guid = s.guid
    WHERE s.backup_type = 'D') s WHERE rn = 1
), diff AS (
  SELECT d.* FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.inst, s.database_name ORDER BY s.finish DESC, s.backup_set_id DESC) AS rn
    FROM sets s JOIN cur c ON c.inst = s.inst AND c.database_name = s.database_name AND c.guid = s.guid
    JOIN anchor a ON a.inst = s.inst AND a.database_name = s.database_name
    WHERE s.backup_type = 'I' AND s.base_lsn = a.checkpoint_lsn) d WHERE rn = 1
), base AS (
  SELECT a.inst, a.database_name, a.fork_guid, coalesce(d.last_lsn, a.last_lsn) AS base_last, d.backup_set_id IS NOT NULL AS has_diff
  FROM anchor a LEFT JOIN diff d ON d.inst = a.inst AND d.database_name = a.database_name
), logs AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.inst, s.database_name ORDER BY s.first_lsn, s.last_lsn, s.backup_set_id)
              + CASE WHEN b.has_diff THEN 2 ELSE 1 END AS step
  FROM sets s JOIN base b ON b.inst = s.inst AND b.database_name = s.database_name
  WHERE s.backup_type = 'L' AND s.fork_guid = b.fork_guid AND s.last_lsn > b.base_last
), chain AS (
SELECT inst AS instance_name, database_name, 1 AS step, backup_set_id, backup_type, first_lsn, last_lsn, finish FROM anchor
UNION ALL
SELECT inst, database_name, 2, backup_set_id, backup_type, first_lsn, last_lsn, finish FROM diff
UNION ALL
SELECT inst, database_name, CAST(step AS INTEGER), backup_set_id, backup_type, first_lsn, last_lsn, finish FROM logs

), marked AS (
  SELECT *, lag(last_lsn) OVER w AS prev_last, lag(backup_type) OVER w AS prev_type, lag(backup_set_id) OVER w AS prev_id
  FROM chain WINDOW w AS (PARTITION BY instance_name, database_name ORDER BY step)
), flagged AS (
  SELECT *, backup_type = 'L' AND CASE WHEN prev_type = 'L' THEN first_lsn <> prev_last
                                       ELSE coalesce(first_lsn > prev_last, true) END AS broken
  FROM marked
)
SELECT instance_name, database_name,
       count(*) FILTER (WHERE backup_type = 'D') = 1 AND count(*) FILTER (WHERE backup_type = 'I') <= 1
         AND count(*) FILTER (WHERE broken) = 0 AS valid,
       CAST(count(*) FILTER (WHERE backup_type = 'L') AS INTEGER) AS logs,
       min_by(struct_pack(id := CASE WHEN prev_type = 'L' THEN prev_id END), step) FILTER (WHERE broken).id AS gap_after_set_id
FROM flagged GROUP BY instance_name, database_name
