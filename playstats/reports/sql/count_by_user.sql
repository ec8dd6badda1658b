SELECT user_name, count(*) AS listen_count FROM listens GROUP BY ALL
