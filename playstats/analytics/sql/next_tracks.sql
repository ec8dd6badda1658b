WITH heard AS (FROM listens), ${session_steps},
moves AS (
    SELECT recording_msid, lead(recording_msid) OVER session AS next_recording_msid
    FROM in_sessions
    WINDOW session AS (PARTITION BY user_name, session_no ORDER BY listened_at, recording_msid)
)
SELECT recording_msid,
    row_number() OVER (PARTITION BY recording_msid ORDER BY count(*) DESC, next_recording_msid)::INTEGER AS position,
    next_recording_msid, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY recording_msid) AS probability
FROM moves
WHERE recording_msid <> next_recording_msid
GROUP BY recording_msid, next_recording_msid
QUALIFY position <= 3
