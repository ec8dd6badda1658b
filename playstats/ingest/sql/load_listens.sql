WITH ${staged_steps}
SELECT user_name, recording_msid, listened_at, count(*) AS event_count, count(created_at) = 0 AS is_new
FROM staged LEFT JOIN listens USING (user_name, recording_msid, listened_at)
WHERE user_name IS NOT NULL AND listened_at IS NOT NULL AND recording_msid IN (
    SELECT recording_msid FROM tracks UNION SELECT recording_msid FROM staged WHERE artist_msid IS NOT NULL
)
GROUP BY user_name, recording_msid, listened_at
