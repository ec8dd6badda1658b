WITH ${staged_steps},
marked AS (
    SELECT *, user_name IS NOT NULL AND listened_at IS NOT NULL AS is_timed,
        recording_msid IS NOT NULL AND artist_msid IS NOT NULL AS has_track, is_timed AND has_track AS is_whole
    FROM staged
),
offered (table_name, key, event_no, is_whole) AS (
    SELECT 'artists', [artist_msid], event_no, is_whole FROM marked WHERE artist_msid IS NOT NULL
    UNION ALL SELECT 'releases', [release_msid], event_no, is_whole FROM marked WHERE release_msid IS NOT NULL
    UNION ALL SELECT 'tracks', [recording_msid], event_no, is_whole FROM marked WHERE has_track
    UNION ALL SELECT 'listens', [user_name, recording_msid, listened_at::VARCHAR], event_no, is_whole FROM marked
    WHERE is_timed AND recording_msid IN (SELECT recording_msid FROM marked WHERE has_track)
),
winners AS (
    SELECT table_name, min(event_no) AS in_bulk, min(event_no) FILTER (is_whole) AS in_full
    FROM offered
    GROUP BY table_name, key
)
SELECT table_name, count(in_full) AS rows_full, count(in_bulk) AS rows_bulk, rows_bulk - rows_full AS only_bulk,
    count(*) FILTER (in_full <> in_bulk) AS other_winner
FROM (VALUES ('artists'), ('releases'), ('tracks'), ('listens')) t (table_name) LEFT JOIN winners USING (table_name)
GROUP BY table_name
