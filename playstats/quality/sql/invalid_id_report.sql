WITH ${staged_steps}
SELECT event_no, field_name, invalid_value
FROM staged_fields UNPIVOT (invalid_value FOR field_name IN (recording_mbid, release_mbid, track_mbid))
WHERE user_name IS NOT NULL AND seconds IS NOT NULL
    AND invalid_value <> '' AND NOT regexp_matches(lower(invalid_value), ${uuid_pattern})
