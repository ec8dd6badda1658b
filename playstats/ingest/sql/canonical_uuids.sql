WITH ${staged_steps}
SELECT event_no, artist_msid, recording_msid, release_msid FROM staged
