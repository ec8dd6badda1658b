WITH RECURSIVE identifiers AS (
    SELECT recording_msid, kind, value
    FROM tracks UNPIVOT (value FOR kind IN (recording_mbid, isrc, spotify_id))
    WHERE value <> ''
),
links AS (
    SELECT a.recording_msid AS here, b.recording_msid AS there
    FROM identifiers a JOIN identifiers b USING (kind, value)
),
reach (recording_msid, reached) AS (
    SELECT recording_msid, recording_msid FROM tracks
    UNION
    SELECT recording_msid, there FROM reach JOIN links ON reached = here
),
members AS (SELECT recording_msid, min(reached) AS canonical_msid FROM reach GROUP BY ALL),
plays AS (SELECT recording_msid, count(*) AS listen_count FROM listens GROUP BY ALL)
SELECT recording_msid, canonical_msid, count(*) OVER cluster AS cluster_size,
    coalesce(sum(listen_count) OVER cluster, 0)::BIGINT AS cluster_listens
FROM members LEFT JOIN plays USING (recording_msid)
WINDOW cluster AS (PARTITION BY canonical_msid)
