WITH ${staged_steps}
SELECT count(recording_msid) AS keyed_count FROM staged_fields
