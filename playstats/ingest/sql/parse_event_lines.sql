WITH ${line_steps}
SELECT * EXCLUDE (file_name) FROM records
