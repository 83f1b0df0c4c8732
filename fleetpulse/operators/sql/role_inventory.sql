-- Server logins of each instance's latest capture day with their fixed server role flags.
WITH r AS (
  SELECT *, upper(trim(instance_name)) AS inst, date_trunc('day', captured_at) AS capture FROM role_memberships
), cur AS (
  SELECT * FROM r WHERE capture = (SELECT max(capture) FROM r r2 WHERE r2.inst = r.inst)
    AND scope = 'SERVER' AND member_type IN ('S', 'U', 'G') AND NOT starts_with(member_name, '##')
    AND upper(trim(member_name)) NOT IN ('NT SERVICE\MSSQLSERVER', 'NT SERVICE\SQLSERVERAGENT', 'NT SERVICE\SQLWRITER',
                                         'NT SERVICE\WINMGMT', 'NT AUTHORITY\SYSTEM')
)
SELECT inst AS instance_name, min(member_name) AS member_name, min(member_type) AS member_type, bool_or(is_disabled) AS is_disabled,
       coalesce(bool_or(lower(trim(role_name)) = 'sysadmin'), false) AS sysadmin,
       coalesce(bool_or(lower(trim(role_name)) = 'securityadmin'), false) AS securityadmin,
       coalesce(bool_or(lower(trim(role_name)) = 'serveradmin'), false) AS serveradmin,
       coalesce(bool_or(lower(trim(role_name)) = 'setupadmin'), false) AS setupadmin,
       coalesce(bool_or(lower(trim(role_name)) = 'processadmin'), false) AS processadmin,
       coalesce(bool_or(lower(trim(role_name)) = 'diskadmin'), false) AS diskadmin,
       coalesce(bool_or(lower(trim(role_name)) = 'dbcreator'), false) AS dbcreator,
       coalesce(bool_or(lower(trim(role_name)) = 'bulkadmin'), false) AS bulkadmin
FROM cur GROUP BY inst, upper(trim(member_name))
