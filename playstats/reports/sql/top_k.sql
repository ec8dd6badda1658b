SELECT *, row_number() OVER (ORDER BY listen_count DESC, user_name)::INTEGER AS position FROM (${top_users})
