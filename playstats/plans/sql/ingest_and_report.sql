WITH ${line_steps}, heard AS (FROM accepted), ${day_steps}
SELECT * FROM active_report
