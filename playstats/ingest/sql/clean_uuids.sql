WITH ${staged_steps}
SELECT event_no, nullif(regexp_extract(lower(COLUMNS('_mbid$')), ${uuid_pattern}), '')
FROM (SELECT event_no, recording_mbid, release_mbid, track_mbid FROM staged_fields)
