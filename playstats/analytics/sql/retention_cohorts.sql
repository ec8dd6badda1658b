WITH ${week_steps}
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_offset,
    count(DISTINCT user_name) AS cohort_size, count(*) FILTER (week = week_start) AS active_users,
    100::DOUBLE * active_users / cohort_size AS retention_percent
FROM user_weeks JOIN weeks ON week_start >= cohort_week
GROUP BY cohort_week, week_start
