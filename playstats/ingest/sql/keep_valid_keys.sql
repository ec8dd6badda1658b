WITH ${staged_steps}
SELECT event_no AS position, recording_msid, artist_msid
FROM staged
WHERE recording_msid IS NOT NULL AND artist_msid IS NOT NULL
