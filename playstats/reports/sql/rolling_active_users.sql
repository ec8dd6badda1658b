WITH heard AS (FROM listens), ${day_steps}
SELECT * FROM active_report ORDER BY date
