WITH ${line_steps},
loaded_tables (table_name) AS (VALUES ('artists'), ('releases'), ('tracks'), ('track_tags'), ('listens')),
stored (table_name, key) AS (
    SELECT 'artists', [artist_msid] FROM artists
    UNION ALL SELECT 'releases', [release_msid] FROM releases
    UNION ALL SELECT 'tracks', [recording_msid] FROM tracks
    UNION ALL SELECT 'track_tags', [recording_msid, tag] FROM track_tags
    UNION ALL SELECT 'listens', [user_name, recording_msid, listened_at::VARCHAR] FROM listens
),
offered (table_name, key) AS (
    SELECT 'artists', [artist_msid] FROM accepted
    UNION ALL SELECT 'releases', [release_msid] FROM accepted WHERE release_msid IS NOT NULL
    UNION ALL SELECT 'tracks', [recording_msid] FROM accepted
    UNION ALL SELECT 'track_tags', [recording_msid, tag] FROM accepted, unnest(tags) t (tag) WHERE tag IS NOT NULL
    UNION ALL SELECT 'listens', [user_name, recording_msid, listened_at::VARCHAR] FROM accepted
)
${load_summary}
