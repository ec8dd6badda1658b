SELECT count(DISTINCT user_name) AS user_count FROM listens
