WITH members AS (SELECT recording_msid, canonical_msid FROM (${recording_clusters}) WHERE cluster_size > 1),
plays AS (
    SELECT canonical_msid, count(*) FILTER (recording_msid <> canonical_msid) AS listens_moved,
        count(DISTINCT (user_name, listened_at)) AS listen_count, min(created_at) AS first_loaded
    FROM listens JOIN members USING (recording_msid) GROUP BY ALL
),
tags AS (
    SELECT canonical_msid, count(DISTINCT tag) AS n
    FROM track_tags JOIN members USING (recording_msid) GROUP BY ALL
),
links AS (
    SELECT canonical_msid, count(DISTINCT work_mbid) AS n
    FROM track_works JOIN members USING (recording_msid) GROUP BY ALL
)
SELECT canonical_msid AS recording_msid, tracks_removed, coalesce(listens_moved, 0) AS listens_moved,
    coalesce(listen_count, 0) AS listen_count, coalesce(tags.n, 0) AS tag_count, coalesce(links.n, 0) AS work_count,
    first_loaded
FROM (SELECT canonical_msid, count(*) - 1 AS tracks_removed FROM members GROUP BY ALL)
LEFT JOIN plays USING (canonical_msid) LEFT JOIN tags USING (canonical_msid) LEFT JOIN links USING (canonical_msid)
