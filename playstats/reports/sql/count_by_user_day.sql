SELECT user_name, listened_at::DATE AS date, count(*) AS listen_count FROM listens GROUP BY ALL
