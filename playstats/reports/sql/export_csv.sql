SELECT recording_msid, track_name FROM tracks
