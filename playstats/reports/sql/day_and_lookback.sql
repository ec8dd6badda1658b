SELECT date, date - 6 AS period_start FROM (${date_spine})
