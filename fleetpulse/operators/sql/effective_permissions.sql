-- Permissions held directly or through roles; each is compared with all DENY rows of its principal.
WITH RECURSIVE cur AS (
  SELECT *, replace(upper(trim(instance_name)), 'ẞ', 'SS') AS inst, date_trunc('day', captured_at) AS cap FROM role_memberships
), e AS (
  SELECT DISTINCT inst, database_name AS db, replace(upper(trim(role_name)), 'ẞ', 'SS') AS role,
         replace(upper(trim(member_name)), 'ẞ', 'SS') AS member, member_type = 'R' AS nests
  FROM cur WHERE cap = (SELECT max(cap) FROM cur c WHERE c.inst = cur.inst)
    AND scope = 'DATABASE' AND role_name IS NOT NULL AND database_name IS NOT NULL
), walk(inst, db, role, member, nests) AS (
  SELECT inst, db, role, member, nests FROM e
  UNION
  SELECT w.inst, w.db, w.role, e.member, e.nests FROM walk w JOIN e ON e.inst = w.inst AND e.db = w.db AND e.role = w.member WHERE w.nests
), d AS (
  SELECT *, replace(upper(trim(instance_name)), 'ẞ', 'SS') AS inst FROM database_details
), own AS (
  SELECT DISTINCT inst, db, replace(upper(trim(p.grantee_name)), 'ẞ', 'SS') AS grantee, p.securable_class AS cls, p.schema_name AS sch,
         p.object_name AS obj, p.column_name AS col, p.permission AS perm, p.state AS st
  FROM (SELECT inst, database_name AS db, unnest(permissions) AS p FROM d
        WHERE captured_at = (SELECT max(captured_at) FROM d x WHERE x.inst = d.inst))
), held AS (
  SELECT grantee AS principal, * FROM own
  UNION
  SELECT w.member, o.* FROM own o JOIN (SELECT DISTINCT inst, db, role, member FROM walk) w ON w.inst = o.inst AND w.db = o.db AND w.role = o.grantee
)
SELECT DISTINCT inst AS instance_name, db AS database_name, principal AS principal_name, grantee AS grantee_name, cls AS securable_class,
  sch AS schema_name, obj AS object_name, col AS column_name, perm AS permission,
  CASE WHEN st = 'DENY' THEN st ELSE st
    || CASE WHEN cls <> 'SCHEMA' AND EXISTS (SELECT 1 FROM held x WHERE x.inst = h.inst AND x.db = h.db AND x.principal = h.principal
         AND x.perm = h.perm AND x.st = 'DENY' AND x.cls = 'SCHEMA' AND x.sch = h.sch) THEN ' (schema denied)' ELSE '' END
    || CASE WHEN EXISTS (SELECT 1 FROM held x WHERE x.inst = h.inst AND x.db = h.db AND x.principal = h.principal AND x.perm = h.perm
         AND x.st = 'DENY' AND x.cls = h.cls AND coalesce(x.sch, '') = coalesce(h.sch, '') AND coalesce(x.obj, '') = coalesce(h.obj, '')
         AND coalesce(x.col, '') = coalesce(h.col, '')) THEN ' (denied)' ELSE '' END
    || CASE WHEN cls <> 'COLUMN' AND EXISTS (SELECT 1 FROM held x WHERE x.inst = h.inst AND x.db = h.db AND x.principal = h.principal
         AND x.perm = h.perm AND x.st = 'DENY' AND x.cls = 'COLUMN' AND x.sch = h.sch AND x.obj = h.obj) THEN ' (column(s) denied)' ELSE '' END
  END AS state
FROM held h
