WITH ${staged_steps}
SELECT recording_msid, tag FROM track_tags
UNION
SELECT recording_msid, tag FROM staged, unnest(tags) t (tag) WHERE recording_msid IS NOT NULL AND tag IS NOT NULL
