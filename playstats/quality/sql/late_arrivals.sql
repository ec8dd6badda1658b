WITH delays AS (SELECT *, created_at::DATE - listened_at::DATE AS delay FROM listens)
SELECT created_at::DATE AS load_date, count(*) AS listen_count, count(*) FILTER (delay > 1) AS late_count,
    count(DISTINCT user_name) FILTER (delay > 1) AS late_user_count,
    count(DISTINCT listened_at::DATE) FILTER (delay > 1) AS restated_day_count,
    max(delay)::INTEGER AS max_delay_days
FROM delays
GROUP BY load_date
