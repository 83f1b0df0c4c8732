-- Every distinct error-log line.
SELECT DISTINCT instance_name, log_file, line_no, log_date, process_info, text FROM errorlog_lines
