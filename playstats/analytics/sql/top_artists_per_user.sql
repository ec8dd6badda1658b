WITH plays AS (
    SELECT user_name, artist_msid, count(*) AS listen_count
    FROM listens JOIN tracks USING (recording_msid)
    GROUP BY ALL
)
SELECT user_name,
    row_number() OVER (PARTITION BY user_name ORDER BY listen_count DESC, artist_msid)::INTEGER AS position,
    artist_msid, artist_name, listen_count,
    100::DOUBLE * listen_count / sum(listen_count) OVER (PARTITION BY user_name) AS percent_of_user
FROM plays LEFT JOIN artists USING (artist_msid)
QUALIFY position <= 5
