WITH ${staged_steps}
SELECT event_no, release_msid AS given, nullif(release_msid, '') AS release_msid FROM staged_fields
