WITH ${staged_steps}
SELECT event_no, recording_mbid, release_mbid, track_mbid FROM staged
