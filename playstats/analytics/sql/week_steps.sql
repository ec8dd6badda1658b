-- Shared steps: each user's active weeks with their first one, and every week from the table's first to its last.
user_weeks AS (
    SELECT DISTINCT user_name, date_trunc('week', listened_at)::DATE AS week,
        min(week) OVER (PARTITION BY user_name) AS cohort_week
    FROM listens
),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAYS))::DATE AS week_start FROM user_weeks)
