SELECT DISTINCT ON (user_name) user_name, recording_msid, listened_at
FROM listens
ORDER BY user_name, listened_at, recording_msid
