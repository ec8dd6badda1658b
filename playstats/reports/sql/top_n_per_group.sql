SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY listen_count DESC, date)::INTEGER AS position
FROM (${count_by_user_day})
QUALIFY position <= 3
