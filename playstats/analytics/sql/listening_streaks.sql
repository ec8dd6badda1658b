WITH heard AS (FROM listens), ${day_steps},
starts AS (SELECT user_name, day FROM user_days EXCEPT SELECT user_name, day + 1 FROM user_days),
ends AS (SELECT user_name, day FROM user_days EXCEPT SELECT user_name, day - 1 FROM user_days),
streaks AS (
    SELECT s.user_name, s.day AS first_day, min(e.day) AS last_day, (last_day - first_day + 1)::INTEGER AS days
    FROM starts s JOIN ends e ON s.user_name = e.user_name AND s.day <= e.day
    GROUP BY s.user_name, s.day
)
SELECT user_name, count(*) AS streak_count, max(days) AS longest_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_start,
    max(if(last_day = (SELECT max(day) FROM user_days), days, 0)) AS current_days
FROM streaks
GROUP BY user_name
