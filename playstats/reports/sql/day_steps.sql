-- Shared steps on "heard", any table of listens: its user days, and every day from its first to its last.
user_days AS (SELECT user_name, listened_at::DATE AS day, count(*) AS listen_count FROM heard GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM user_days),
active AS (
    SELECT date::TIMESTAMP AS date,
        (SELECT count(DISTINCT user_name) FROM user_days WHERE date - day BETWEEN 0 AND 6) AS number_active_users
    FROM calendar
),
active_report AS (
    SELECT *, 100::DOUBLE * number_active_users / (SELECT count(DISTINCT user_name) FROM user_days)
        AS percentage_active_users
    FROM active
)
