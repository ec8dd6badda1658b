WITH ${week_steps},
states AS (
    SELECT week_start, bool_or(week = week_start) AS is_active, bool_or(week = week_start - 7) AS was_active,
        bool_or(cohort_week = week_start) AS is_new
    FROM weeks JOIN user_weeks ON week <= week_start
    GROUP BY week_start, user_name
)
SELECT week_start, count(*) FILTER (is_active) AS active_users, count(*) FILTER (is_new) AS new_users,
    count(*) FILTER (is_active AND was_active) AS retained_users,
    active_users - new_users - retained_users AS returned_users,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM states
GROUP BY week_start
