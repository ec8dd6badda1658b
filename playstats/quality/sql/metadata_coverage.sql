WITH flags AS (
    SELECT (SELECT count(*) FROM listens l WHERE l.recording_msid = t.recording_msid) AS plays,
        coalesce(COLUMNS('release_msid|_mbid$|isrc|spotify_id|tracknumber')::VARCHAR, '') <> '',
        recording_msid IN (SELECT recording_msid FROM track_tags) AS tags,
        recording_msid IN (SELECT recording_msid FROM track_works) AS works
    FROM tracks t
),
having_detail AS (FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE plays) INTO NAME detail VALUE has) WHERE has),
details (detail) AS (
    SELECT unnest(['release_msid', 'recording_mbid', 'release_group_mbid', 'isrc', 'spotify_id', 'tracknumber',
        'track_mbid', 'tags', 'works'])
)
SELECT detail, count(has) AS track_count,
    100::DOUBLE * track_count / nullif((SELECT count(*) FROM flags), 0) AS track_percent,
    coalesce(sum(plays), 0)::BIGINT AS listen_count,
    100::DOUBLE * listen_count / nullif((SELECT sum(plays) FROM flags), 0) AS listen_percent
FROM details LEFT JOIN having_detail USING (detail)
GROUP BY detail
