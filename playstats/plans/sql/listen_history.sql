WITH tag_lists AS (SELECT recording_msid, list(tag ORDER BY tag) AS tags FROM track_tags GROUP BY ALL)
SELECT user_name, recording_msid, listened_at, track_name, artist_msid, artist_name, release_name,
    coalesce(tags, []) AS tags
FROM listens
LEFT JOIN tracks USING (recording_msid)
LEFT JOIN artists USING (artist_msid)
LEFT JOIN releases USING (release_msid)
LEFT JOIN tag_lists USING (recording_msid)
