WITH plays AS (
    SELECT recording_msid, count(*) AS listen_count, count(DISTINCT user_name) AS listener_count
    FROM listens
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY listen_count DESC, listener_count DESC, recording_msid)::INTEGER AS position,
    recording_msid, track_name, artist_name, listen_count, listener_count
FROM plays JOIN tracks USING (recording_msid) LEFT JOIN artists USING (artist_msid)
QUALIFY position <= 100
