SELECT count(DISTINCT user_name) AS user_count
FROM listens
WHERE listened_at >= TIMESTAMP '2019-03-01' AND listened_at < TIMESTAMP '2019-03-02'
