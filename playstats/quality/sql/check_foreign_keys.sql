WITH orphans (child_table, child_column, missing_key, created_at) AS (
    SELECT 'tracks', 'artist_msid', artist_msid, created_at FROM tracks ANTI JOIN artists USING (artist_msid)
    UNION ALL SELECT 'tracks', 'release_msid', release_msid, created_at
    FROM tracks ANTI JOIN releases USING (release_msid)
    UNION ALL SELECT 'track_tags', 'recording_msid', recording_msid, created_at
    FROM track_tags ANTI JOIN tracks USING (recording_msid)
    UNION ALL SELECT 'track_works', 'recording_msid', recording_msid, created_at
    FROM track_works ANTI JOIN tracks USING (recording_msid)
    UNION ALL SELECT 'track_works', 'work_mbid', work_mbid, created_at
    FROM track_works ANTI JOIN works USING (work_mbid)
    UNION ALL SELECT 'listens', 'recording_msid', recording_msid, created_at
    FROM listens ANTI JOIN tracks USING (recording_msid)
)
SELECT child_table, child_column, missing_key, count(*) AS orphan_count, min(created_at) AS first_created_at
FROM orphans
WHERE missing_key IS NOT NULL
GROUP BY ALL
