-- Readable frequency, days and sub-day text of every scheduled catalog row.
SELECT instance_name, job_id, freq_type,
  CASE freq_type WHEN 1 THEN 'Once' WHEN 4 THEN 'Daily' WHEN 8 THEN 'Weekly' WHEN 16 THEN 'Monthly'
                 WHEN 32 THEN 'Monthly relative' WHEN 64 THEN 'When the agent starts' WHEN 128 THEN 'When idle' END AS frequency,
  CASE WHEN freq_type = 8 THEN nullif(concat_ws(', ',
          CASE WHEN freq_interval & 1 <> 0 THEN 'Sunday' END, CASE WHEN freq_interval & 2 <> 0 THEN 'Monday' END,
          CASE WHEN freq_interval & 4 <> 0 THEN 'Tuesday' END, CASE WHEN freq_interval & 8 <> 0 THEN 'Wednesday' END,
          CASE WHEN freq_interval & 16 <> 0 THEN 'Thursday' END, CASE WHEN freq_interval & 32 <> 0 THEN 'Friday' END,
          CASE WHEN freq_interval & 64 <> 0 THEN 'Saturday' END), '')
       WHEN freq_type = 16 THEN 'day ' || freq_interval
       WHEN freq_type = 4 THEN 'every ' || freq_interval || ' days' END AS days,
  CASE freq_subday_type WHEN 1 THEN 'once' WHEN 2 THEN 'every ' || freq_subday_interval || ' seconds'
       WHEN 4 THEN 'every ' || freq_subday_interval || ' minutes' WHEN 8 THEN 'every ' || freq_subday_interval || ' hours' END AS subday
FROM job_catalog
WHERE freq_type IS NOT NULL
