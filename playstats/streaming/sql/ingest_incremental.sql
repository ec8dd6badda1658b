WITH ${line_steps},
loaded_artists AS (SELECT artist_msid, arg_min(artist_name, line_no) AS artist_name FROM accepted GROUP BY ALL),
loaded_tracks AS (
    SELECT recording_msid, arg_min(artist_msid, line_no) AS artist_msid,
        count(DISTINCT (user_name, listened_at)) AS plays
    FROM accepted
    GROUP BY recording_msid
)
SELECT artist_msid, artist_name, count(recording_msid) AS track_count,
    coalesce(sum(plays), 0)::BIGINT AS listen_count
FROM loaded_artists LEFT JOIN loaded_tracks USING (artist_msid)
GROUP BY artist_msid, artist_name
