WITH ranked AS (
    SELECT date_trunc('week', listened_at)::DATE AS week_start, artist_msid,
        count(DISTINCT user_name) AS listener_count, count(*) AS listen_count,
        row_number() OVER (PARTITION BY week_start ORDER BY listener_count DESC, listen_count DESC, artist_msid)
            ::INTEGER AS position
    FROM listens JOIN tracks USING (recording_msid)
    GROUP BY week_start, artist_msid
)
SELECT week_start, position, artist_msid, artist_name, listener_count, listen_count,
    (SELECT position FROM ranked p WHERE p.artist_msid = r.artist_msid AND p.week_start = r.week_start - 7)
        AS previous_position
FROM ranked r LEFT JOIN artists USING (artist_msid)
WHERE position <= 20
