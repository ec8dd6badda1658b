WITH heard AS (FROM listens), ${session_steps}
SELECT user_name, session_no, min(listened_at) AS session_start, max(listened_at) AS session_end,
    count(*) AS listen_count, count(DISTINCT recording_msid) AS recording_count,
    first(recording_msid ORDER BY listened_at, recording_msid) AS opening_recording_msid
FROM in_sessions
GROUP BY user_name, session_no
