WITH ${line_steps},
numbered AS (
    SELECT line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_in_file FROM listen_lines
),
given AS (FROM line_fields SEMI JOIN accepted USING (line_no) JOIN numbered USING (line_no))
SELECT file_name, line_in_file, field_name, invalid_value
FROM given UNPIVOT (invalid_value FOR field_name IN (recording_mbid, release_mbid, track_mbid))
WHERE invalid_value <> '' AND NOT regexp_matches(lower(invalid_value), ${uuid_pattern})
