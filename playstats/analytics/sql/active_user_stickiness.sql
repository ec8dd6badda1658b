WITH heard AS (FROM listens), ${day_steps}
SELECT date, count(DISTINCT user_name) FILTER (date - day < 1) AS users_1d,
    count(DISTINCT user_name) FILTER (date - day < 7) AS users_7d,
    count(DISTINCT user_name) FILTER (date - day < 30) AS users_30d,
    count(DISTINCT user_name) FILTER (date - day < 90) AS users_90d,
    users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN user_days ON day <= date
GROUP BY date
