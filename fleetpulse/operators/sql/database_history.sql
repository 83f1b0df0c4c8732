-- Periods of consecutive captures that list a database with the same settings.
WITH seen AS (
  SELECT upper(trim(instance_name)) AS instance_name, database_id, captured_at,
         any_value({'database_name': database_name, 'create_date': create_date, 'owner_name': owner_name, 'collation_name': collation_name,
                    'compatibility_level': compatibility_level, 'recovery_model_desc': recovery_model_desc, 'state_desc': state_desc,
                    'is_read_only': is_read_only}) AS s
  FROM database_catalog GROUP BY ALL
), captures AS (
  SELECT *, row_number() OVER w AS place, lead(captured_at) OVER w AS next
  FROM (SELECT DISTINCT instance_name, captured_at FROM seen) WINDOW w AS (PARTITION BY instance_name ORDER BY captured_at)
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY instance_name, database_id, s ORDER BY place) AS run
  FROM seen JOIN captures USING (instance_name, captured_at)
)
SELECT instance_name, database_id, s.database_name, s.create_date, s.owner_name, s.collation_name, s.compatibility_level,
       s.recovery_model_desc, s.state_desc, s.is_read_only, min(captured_at) AS valid_from,
       nullif(max(coalesce(next, TIMESTAMP '9999-12-31')), TIMESTAMP '9999-12-31') AS valid_to
FROM runs GROUP BY instance_name, database_id, s, run
