WITH ${line_steps}
SELECT line_no, file_name, line,
    CASE WHEN line_no NOT IN (SELECT line_no FROM objects) THEN 'malformed_json'
        WHEN line_no NOT IN (SELECT line_no FROM records) THEN 'missing_required'
        ELSE 'invalid_key' END AS reason
FROM listen_lines ANTI JOIN accepted USING (line_no)
