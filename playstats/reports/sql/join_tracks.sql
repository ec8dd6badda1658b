SELECT user_name, recording_msid, listened_at, track_name FROM listens JOIN tracks USING (recording_msid)
