WITH sizes (table_name, row_count) AS (
    SELECT 'artists', count(*) FROM artists
    UNION ALL SELECT 'releases', count(*) FROM releases
    UNION ALL SELECT 'tracks', count(*) FROM tracks
    UNION ALL SELECT 'track_tags', count(*) FROM track_tags
    UNION ALL SELECT 'works', count(*) FROM works
    UNION ALL SELECT 'track_works', count(*) FROM track_works
    UNION ALL SELECT 'listens', count(*) FROM listens
)
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'timestamp_ntz' END AS data_type,
    CASE WHEN table_name IN ('artists', 'releases', 'tracks', 'works') THEN ordinal_position = 1
        ELSE column_name <> 'created_at' END AS in_primary_key,
    0::BIGINT AS rows_when_new, row_count AS rows_after_repeat
FROM information_schema.columns JOIN sizes USING (table_name)
