SELECT DISTINCT ON (user_name) user_name, recording_msid, track_name, listened_at AS first_listen
FROM listens JOIN tracks USING (recording_msid)
ORDER BY user_name, listened_at, recording_msid
