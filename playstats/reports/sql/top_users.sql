SELECT user_name, count(*) AS listen_count FROM listens GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10
