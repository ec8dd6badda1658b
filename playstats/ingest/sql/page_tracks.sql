WITH ${staged_steps}
SELECT recording_msid, arg_min(track_name, event_no) AS track_name,
    row_number() OVER (ORDER BY recording_msid) - 1 AS row_offset, row_offset // 10000 AS page_no
FROM staged
WHERE recording_msid IS NOT NULL
GROUP BY recording_msid
