-- Numbered error lines with the trimmed text of the next line of their instance and log file.
WITH d AS (
  SELECT DISTINCT upper(trim(instance_name)) AS inst, log_file, line_no, log_date, text FROM errorlog_lines
), one AS (
  SELECT DISTINCT ON (inst, log_file, line_no) * FROM d
  ORDER BY inst, log_file, line_no, log_date ASC NULLS FIRST, text ASC NULLS FIRST
), n AS (
  SELECT inst, log_file, line_no, lead(text) OVER (PARTITION BY inst, log_file ORDER BY line_no) AS next_text FROM one
), m AS (
  SELECT *, regexp_extract(text, '^\s*Error:\s*(\d+),\s*Severity:\s*(\d+),\s*State:\s*(\d+)\.\s*$', ['e', 's', 't']) AS x
  FROM d JOIN n USING (inst, log_file, line_no)
  WHERE regexp_full_match(text, '\s*Error:\s*\d+,\s*Severity:\s*\d+,\s*State:\s*\d+\.\s*')
)
SELECT inst AS instance_name, log_file, line_no, log_date, CAST(x.e AS INTEGER) AS error_number,
       CAST(x.s AS INTEGER) AS severity, CAST(x.t AS INTEGER) AS state, trim(next_text) AS message
FROM m
