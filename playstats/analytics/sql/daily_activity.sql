WITH heard AS (FROM listens), ${day_steps},
starts AS (SELECT min(day) AS first_day FROM user_days GROUP BY user_name)
SELECT date, count(user_name) AS listen_count, count(DISTINCT user_name) AS user_count,
    count(DISTINCT recording_msid) AS recording_count,
    (SELECT count(*) FROM starts WHERE first_day = date) AS new_user_count,
    (SELECT count(*) FROM starts WHERE first_day <= date) AS users_to_date
FROM calendar LEFT JOIN listens ON listened_at::DATE = date
GROUP BY date
