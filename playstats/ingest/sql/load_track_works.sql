WITH ${staged_steps},
links AS (
    SELECT DISTINCT recording_msid, lower(element) AS work_mbid
    FROM staged, unnest(work_mbids) t (element)
    WHERE recording_msid IS NOT NULL AND artist_msid IS NOT NULL AND regexp_matches(lower(element), ${uuid_pattern})
)
SELECT recording_msid, work_mbid, work_mbid NOT IN (SELECT work_mbid FROM works) AS is_new_work,
    created_at IS NULL AS is_new_link
FROM links LEFT JOIN track_works USING (recording_msid, work_mbid)
