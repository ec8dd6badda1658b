WITH keys AS (
    SELECT event_no, recording_msid AS top_msid, track_metadata.additional_info.recording_msid AS nested_msid,
        regexp_matches(lower(top_msid), ${uuid_pattern}) AS has_top,
        regexp_matches(lower(nested_msid), ${uuid_pattern}) AS has_nested
    FROM staged_events
)
SELECT event_no, top_msid, nested_msid,
    CASE WHEN has_top AND has_nested THEN 'different' WHEN has_top THEN 'only_top'
        WHEN has_nested THEN 'only_nested' ELSE 'neither' END AS problem
FROM keys
WHERE (has_top AND lower(top_msid) = lower(nested_msid)) IS NOT TRUE
