WITH ${staged_steps},
children AS (
    SELECT 'listens' AS table_name, recording_msid FROM listens
    UNION ALL SELECT 'track_tags', recording_msid FROM track_tags
    UNION ALL SELECT 'track_works', recording_msid FROM track_works
),
all_tracks AS (
    SELECT recording_msid, artist_msid, release_msid, false AS restored FROM tracks
    UNION ALL
    SELECT recording_msid, artist_msid, release_msid, true
    FROM staged SEMI JOIN children USING (recording_msid) ANTI JOIN tracks USING (recording_msid)
    WHERE artist_msid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recording_msid ORDER BY event_no) = 1
),
parents (table_name, id, restored) AS (
    SELECT 'artists', artist_msid, false FROM artists
    UNION SELECT 'releases', release_msid, false FROM releases
    UNION SELECT 'works', work_mbid, false FROM works
    UNION SELECT 'artists', artist_msid, true
        FROM all_tracks SEMI JOIN staged USING (artist_msid) ANTI JOIN artists USING (artist_msid)
    UNION SELECT 'releases', release_msid, true
        FROM all_tracks SEMI JOIN staged USING (release_msid) ANTI JOIN releases USING (release_msid)
    UNION SELECT 'works', work_mbid, true FROM track_works ANTI JOIN works USING (work_mbid)
),
judged AS (
    SELECT *, artist_msid NOT IN (SELECT id FROM parents WHERE table_name = 'artists') AS set_aside,
        release_msid IS NOT NULL
            AND release_msid NOT IN (SELECT id FROM parents WHERE table_name = 'releases') AS nulled
    FROM all_tracks
),
fates AS (
    SELECT 'tracks' AS table_name, restored, set_aside, nulled AND NOT set_aside AS changed FROM judged
    UNION ALL SELECT table_name, restored, false, false FROM parents
    UNION ALL SELECT table_name, false, coalesce(set_aside, true), false
        FROM children LEFT JOIN judged USING (recording_msid)
)
SELECT table_name, count(*) FILTER (NOT restored) AS rows_before, count(*) FILTER (restored) AS rows_restored,
    count(*) FILTER (set_aside) AS rows_set_aside, count(*) FILTER (changed) AS rows_changed,
    count(*) FILTER (NOT set_aside) AS rows_after
FROM unnest(['artists', 'releases', 'tracks', 'track_tags', 'works', 'track_works', 'listens']) AS names(table_name)
LEFT JOIN fates USING (table_name)
GROUP BY ALL
