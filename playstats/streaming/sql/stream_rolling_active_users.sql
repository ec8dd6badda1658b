WITH heard AS (${feed_listens}), ${day_steps}
SELECT date, (SELECT count(*) FROM user_days WHERE day = date) AS users_on_day, number_active_users,
    percentage_active_users
FROM active_report
