SELECT user_name, count(*) AS listen_count, count(DISTINCT listened_at::DATE) AS active_days,
    count(DISTINCT recording_msid) AS recording_count, count(DISTINCT artist_msid) AS artist_count,
    min(listened_at) AS first_listen, max(listened_at) AS last_listen,
    100::DOUBLE * listen_count / (SELECT count(*) FROM listens) AS percent_of_listens
FROM listens LEFT JOIN tracks USING (recording_msid)
GROUP BY user_name
