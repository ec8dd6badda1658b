WITH albums AS (
    SELECT release_msid, release_name, count(*) AS track_count
    FROM releases JOIN tracks USING (release_msid)
    GROUP BY ALL
    HAVING count(*) >= 2
),
listeners AS (
    SELECT release_msid, user_name, count(DISTINCT recording_msid) AS tracks_heard
    FROM listens JOIN tracks USING (recording_msid)
    GROUP BY ALL
)
SELECT release_msid, release_name, track_count, count(user_name) AS listener_count,
    count(*) FILTER (tracks_heard = track_count) AS complete_listener_count,
    avg(100::DOUBLE * tracks_heard / track_count) AS mean_percent_heard
FROM albums LEFT JOIN listeners USING (release_msid)
GROUP BY release_msid, release_name, track_count
