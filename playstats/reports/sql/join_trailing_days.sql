WITH heard AS (FROM listens), ${day_steps}
SELECT DISTINCT date, user_name FROM calendar LEFT JOIN user_days ON day > date - 7 AND day <= date
