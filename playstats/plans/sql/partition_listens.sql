SELECT date_trunc('month', listened_at)::DATE AS listen_month, count(*) AS listen_count,
    count(DISTINCT user_name) AS user_count, min(listened_at) AS first_listen, max(listened_at) AS last_listen,
    max(created_at) AS last_loaded
FROM listens
GROUP BY listen_month
