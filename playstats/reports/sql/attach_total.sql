SELECT *, (${count_distinct_users}) AS all_users FROM (${count_distinct_by_day})
