WITH ${line_steps},
loaded_tables (table_name) AS (VALUES ('artists'), ('releases'), ('tracks'), ('listens')),
stored (table_name, key) AS (
    SELECT 'artists', [artist_msid] FROM artists
    UNION ALL SELECT 'releases', [release_msid] FROM releases
    UNION ALL SELECT 'tracks', [recording_msid] FROM tracks
    UNION ALL SELECT 'listens', [user_name, recording_msid, listened_at::VARCHAR] FROM listens
),
described AS (SELECT recording_msid FROM clean_lines WHERE recording_msid IS NOT NULL AND artist_msid IS NOT NULL),
offered (table_name, key) AS (
    SELECT 'artists', [artist_msid] FROM clean_lines WHERE artist_msid IS NOT NULL
    UNION ALL SELECT 'releases', [release_msid] FROM clean_lines WHERE release_msid IS NOT NULL
    UNION ALL SELECT 'tracks', [recording_msid] FROM described
    UNION ALL SELECT 'listens', [user_name, recording_msid, listened_at::VARCHAR] FROM clean_lines
    WHERE user_name IS NOT NULL AND listened_at IS NOT NULL
        AND recording_msid IN (SELECT recording_msid FROM tracks UNION FROM described)
)
${load_summary}
