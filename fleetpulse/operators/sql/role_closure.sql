-- Every simple path from a non-role database member through nested roles, on each instance's
-- latest capture day; names compared in upper case without surrounding blanks (a sharp s folds
-- to SS, as the library's upper case does) and returned in their first stored spelling.
WITH RECURSIVE cur AS (
  SELECT *, replace(upper(trim(instance_name)), 'ẞ', 'SS') AS inst, date_trunc('day', captured_at) AS cap FROM role_memberships
), latest AS (
  SELECT inst, max(cap) AS cap FROM cur GROUP BY inst
), stored AS (
  SELECT c.*, replace(upper(trim(c.member_name)), 'ẞ', 'SS') AS member_key, replace(upper(trim(c.role_name)), 'ẞ', 'SS') AS role_key
  FROM cur c JOIN latest l ON l.inst = c.inst AND l.cap = c.cap
  WHERE c.scope = 'DATABASE' AND c.role_name IS NOT NULL
), names AS (
  SELECT inst, database_name, key, min(name) AS name
  FROM (SELECT inst, database_name, member_key AS key, member_name AS name FROM stored
        UNION ALL SELECT inst, database_name, role_key, role_name FROM stored)
  GROUP BY ALL
), e AS (
  SELECT DISTINCT s.inst, s.database_name, m.name AS member, r.name AS role, s.member_type = 'R' AS member_is_role
  FROM stored s
  JOIN names m ON m.inst = s.inst AND m.database_name IS NOT DISTINCT FROM s.database_name AND m.key = s.member_key
  JOIN names r ON r.inst = s.inst AND r.database_name IS NOT DISTINCT FROM s.database_name AND r.key = s.role_key
), nested AS (
  SELECT DISTINCT inst, database_name, member AS src, role AS dst FROM e WHERE member_is_role
), paths(inst, database_name, start, node, path) AS (
  SELECT DISTINCT inst, database_name, member, role, [member, role] FROM e WHERE NOT member_is_role
  UNION ALL
  SELECT p.inst, p.database_name, p.start, n.dst, list_append(p.path, n.dst)
  FROM paths p JOIN nested n ON n.inst = p.inst AND n.database_name = p.database_name AND n.src = p.node
  WHERE NOT list_contains(p.path, n.dst)
)
SELECT inst AS instance_name, database_name, start AS member_name, node AS role_name,
       CAST(len(path) - 1 AS INTEGER) AS depth, array_to_string(path, ' > ') AS chain
FROM paths
