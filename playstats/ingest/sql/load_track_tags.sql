WITH ${line_steps},
mentions AS (SELECT recording_msid, unnest(tags) AS tag FROM accepted)
SELECT recording_msid, tag, count(*) AS mention_count, count(created_at) = 0 AS is_new
FROM mentions LEFT JOIN track_tags USING (recording_msid, tag)
WHERE tag IS NOT NULL
GROUP BY recording_msid, tag
