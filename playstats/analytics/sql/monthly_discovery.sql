WITH heard AS (
    SELECT user_name, recording_msid, artist_msid, date_trunc('month', listened_at)::DATE AS listen_month,
        listen_month = min(listen_month) OVER (PARTITION BY user_name, recording_msid) AS is_new_recording,
        listen_month = min(listen_month) OVER (PARTITION BY user_name, artist_msid) AS is_new_artist
    FROM listens JOIN tracks USING (recording_msid)
)
SELECT user_name, listen_month, count(*) AS listen_count, count(DISTINCT recording_msid) AS recording_count,
    count(DISTINCT recording_msid) FILTER (is_new_recording) AS new_recording_count,
    count(DISTINCT artist_msid) FILTER (is_new_artist) AS new_artist_count,
    100::DOUBLE * (listen_count - new_recording_count) / listen_count AS repeat_percent
FROM heard
GROUP BY user_name, listen_month
