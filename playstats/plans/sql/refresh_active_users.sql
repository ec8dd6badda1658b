WITH old_report AS (${rolling_active_users}),
heard AS (FROM listens UNION ALL BY NAME FROM (${feed_listens})),
${day_steps}
SELECT date, o.number_active_users AS users_before, n.number_active_users, n.percentage_active_users
FROM active_report n LEFT JOIN old_report o USING (date)
