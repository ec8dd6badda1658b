WITH days AS (SELECT date, listen_count FROM (${daily_activity})),
compared AS (
    SELECT d.date, d.listen_count, median(around.listen_count) AS usual_count
    FROM days d JOIN days around ON abs(around.date - d.date) <= 7
    GROUP BY ALL
)
SELECT *,
    CASE WHEN listen_count = 0 THEN 'missing' WHEN listen_count < usual_count THEN 'low' ELSE 'high' END AS finding
FROM compared
WHERE 2 * listen_count < usual_count OR listen_count > 2 * usual_count
