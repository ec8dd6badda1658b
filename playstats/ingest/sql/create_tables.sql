SELECT table_name, list(column_name ORDER BY position) AS primary_key,
    if(table_name IN ('artists', 'releases', 'tracks'), max(rows_after_repeat), 0) AS row_count
FROM (${create_store})
WHERE in_primary_key
GROUP BY table_name
