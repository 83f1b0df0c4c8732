-- Databases of the latest capture whose name is master, model or msdb in any case.
WITH cat AS (
  SELECT *, upper(trim(instance_name)) AS inst FROM database_catalog
), cur AS (
  SELECT DISTINCT ON (inst, database_id) * FROM cat WHERE captured_at = (SELECT max(captured_at) FROM cat c2 WHERE c2.inst = cat.inst)
)
SELECT inst AS instance_name, database_id, database_name, owner_name, state_desc, create_date
FROM cur WHERE regexp_matches(database_name, '^(master|model|msdb)$', 'i')
