WITH ${staged_steps},
mentions (entity, msid, name, event_no) AS (
    SELECT 'artist', lower(artist_msid), artist_name, event_no FROM staged_fields
    UNION ALL SELECT 'release', lower(release_msid), release_name, event_no FROM staged_fields
    UNION ALL SELECT 'track', lower(recording_msid), track_name, event_no FROM staged_fields
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY entity, msid, name) AS uses
    FROM mentions
    WHERE name IS NOT NULL AND regexp_matches(msid, ${uuid_pattern})
)
SELECT entity, msid, count(DISTINCT name) AS name_count, count(*) AS event_count,
    first(name ORDER BY event_no) AS first_name, first(name ORDER BY uses DESC, event_no) AS usual_name,
    max(uses) AS usual_count
FROM counted
GROUP BY entity, msid
HAVING name_count > 1
