WITH ${line_steps}
SELECT line_no, line_no IN (SELECT line_no FROM records) AS is_complete FROM objects
