SELECT user_name, count(*) AS listen_count, count(*) FILTER (is_streamed) AS streamed_count
FROM (
    SELECT user_name, false AS is_streamed FROM listens
    UNION ALL SELECT user_name, true FROM (${stream_new_listens})
)
GROUP BY user_name
ORDER BY listen_count DESC, user_name
LIMIT 10
