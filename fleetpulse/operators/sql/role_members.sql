-- The least number of memberships between each database role and everyone in it, on each instance's
-- latest capture day. Walks that reach a role again at a greater depth end after as many steps as
-- there are roles.
WITH RECURSIVE cur AS (
  SELECT *, replace(upper(trim(instance_name)), 'ẞ', 'SS') AS inst, date_trunc('day', captured_at) AS cap FROM role_memberships
), e AS (
  SELECT DISTINCT inst, database_name AS db, replace(upper(trim(role_name)), 'ẞ', 'SS') AS role,
         replace(upper(trim(member_name)), 'ẞ', 'SS') AS member, member_type = 'R' AS nests
  FROM cur WHERE cap = (SELECT max(cap) FROM cur c WHERE c.inst = cur.inst)
    AND scope = 'DATABASE' AND role_name IS NOT NULL AND database_name IS NOT NULL
), walk(inst, db, role, member, nests, depth) AS (
  SELECT inst, db, role, member, nests, 1 FROM e
  UNION
  SELECT w.inst, w.db, w.role, e.member, e.nests, w.depth + 1
  FROM walk w JOIN e ON e.inst = w.inst AND e.db = w.db AND e.role = w.member
  WHERE w.nests AND w.depth < 12
)
SELECT inst AS instance_name, db AS database_name, role AS role_name, member AS member_name, CAST(min(depth) AS INTEGER) AS depth
FROM walk WHERE member <> role GROUP BY ALL
