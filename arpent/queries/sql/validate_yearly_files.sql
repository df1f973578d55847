WITH ${shared/records}
SELECT file_name, line_no, reason, raw_text FROM records WHERE reason IS NOT NULL
