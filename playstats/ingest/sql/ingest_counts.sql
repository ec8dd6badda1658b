WITH ${line_steps},
new_listens AS (
    SELECT min(line_no) AS line_no
    FROM accepted ANTI JOIN listens USING (user_name, recording_msid, listened_at)
    GROUP BY user_name, recording_msid, listened_at
)
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (line_no IN (SELECT line_no FROM objects)) AS object_count,
    count(*) FILTER (line_no IN (SELECT line_no FROM line_fields WHERE recording_msid IS NOT NULL)) AS keyed_count,
    count(*) FILTER (line_no IN (SELECT line_no FROM records)) AS record_count,
    count(*) FILTER (line_no IN (SELECT line_no FROM accepted)) AS accepted_count,
    count(*) FILTER (line_no IN (SELECT line_no FROM new_listens)) AS new_listen_count
FROM listen_lines
GROUP BY file_name
