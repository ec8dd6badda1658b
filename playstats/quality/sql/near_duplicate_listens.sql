SELECT user_name, recording_msid, listened_at,
    lag(listened_at) OVER (PARTITION BY user_name, recording_msid ORDER BY listened_at) AS previous_at
FROM listens
QUALIFY listened_at <= previous_at + INTERVAL 30 SECONDS
