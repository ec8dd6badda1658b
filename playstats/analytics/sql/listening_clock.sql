WITH slots AS (
    SELECT weekday::INTEGER AS weekday, unnest(range(24))::INTEGER AS hour_of_day FROM range(1, 8) t (weekday)
)
SELECT weekday, hour_of_day, count(user_name) AS listen_count, count(DISTINCT user_name) AS user_count,
    100::DOUBLE * listen_count / nullif((SELECT count(*) FROM listens), 0) AS percent_of_listens
FROM slots LEFT JOIN listens ON isodow(listened_at) = weekday AND hour(listened_at) = hour_of_day
GROUP BY weekday, hour_of_day
