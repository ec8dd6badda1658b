WITH ${line_steps}
SELECT line_no, line_no IN (SELECT line_no FROM objects) AS is_object FROM listen_lines
