WITH stored AS (
    SELECT 'artists' AS table_name, artist_msid AS key_id, NULL::VARCHAR AS key_text, NULL::TIMESTAMP AS key_time,
        created_at FROM artists
    UNION ALL SELECT 'releases', release_msid, NULL, NULL, created_at FROM releases
    UNION ALL SELECT 'works', work_mbid, NULL, NULL, created_at FROM works
    UNION ALL SELECT 'tracks', recording_msid, NULL, NULL, created_at FROM tracks
    UNION ALL SELECT 'track_tags', recording_msid, tag, NULL, created_at FROM track_tags
    UNION ALL SELECT 'track_works', recording_msid, work_mbid, NULL, created_at FROM track_works
    UNION ALL SELECT 'listens', recording_msid, user_name, listened_at, created_at FROM listens
),
kept_tracks AS (
    SELECT recording_msid FROM tracks
    WHERE created_at::DATE = '2019-01-03' AND recording_msid IN (
        SELECT key_id FROM stored
        WHERE table_name IN ('listens', 'track_tags', 'track_works') AND created_at::DATE <> '2019-01-03'
    )
),
tracks_left AS (FROM tracks WHERE created_at::DATE <> '2019-01-03' OR recording_msid IN (FROM kept_tracks)),
links_left AS (FROM track_works WHERE created_at::DATE <> '2019-01-03' OR recording_msid IN (FROM kept_tracks)),
needed (table_name, key_id) AS (
    SELECT unnest(['tracks', 'track_tags', 'track_works']), recording_msid FROM kept_tracks
    UNION SELECT 'artists', artist_msid FROM tracks_left
    UNION SELECT 'releases', release_msid FROM tracks_left
    UNION SELECT 'works', work_mbid FROM links_left
)
SELECT table_name, key_id, key_text, key_time, if(needed.key_id IS NULL, 'removed', 'kept') AS outcome
FROM stored LEFT JOIN needed USING (table_name, key_id)
WHERE created_at::DATE = '2019-01-03'
