WITH heard AS (FROM listens), ${day_steps}
SELECT date, count(user_name) AS user_count FROM calendar LEFT JOIN user_days ON day = date GROUP BY date
