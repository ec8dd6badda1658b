WITH keys (table_name, key_id, key_text, key_time, is_stored) AS (
    SELECT 'artists', artist_msid, NULL::VARCHAR, NULL::TIMESTAMP, true FROM artists
    UNION ALL SELECT 'releases', release_msid, NULL, NULL, true FROM releases
    UNION ALL SELECT 'tracks', recording_msid, NULL, NULL, true FROM tracks
    UNION ALL SELECT 'track_tags', recording_msid, tag, NULL, true FROM track_tags
    UNION ALL SELECT 'works', work_mbid, NULL, NULL, true FROM works
    UNION ALL SELECT 'track_works', recording_msid, work_mbid, NULL, true FROM track_works
    UNION ALL SELECT 'listens', recording_msid, user_name, listened_at, true FROM listens
    UNION ALL SELECT 'tracks', recording_msid, NULL, NULL, false FROM incoming_tracks
    UNION ALL SELECT 'listens', recording_msid, user_name, listened_at, false FROM incoming_listens
    WHERE user_name IS NOT NULL AND listened_at IS NOT NULL
)
SELECT table_name, key_id, key_text, key_time, count(*) AS row_count, count(*) FILTER (is_stored) AS stored_count
FROM keys
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
