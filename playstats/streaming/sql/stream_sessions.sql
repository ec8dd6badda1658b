WITH heard AS (${feed_listens}), ${session_steps}
SELECT user_name, min(listened_at) AS session_start, max(listened_at) AS session_end, count(*) AS listen_count
FROM in_sessions
GROUP BY user_name, session_no
