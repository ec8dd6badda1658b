WITH heard AS (FROM listens), ${day_steps}
SELECT date FROM calendar
