WITH ${line_steps}
SELECT line_no AS position, recording_msid, tag FROM accepted, unnest(tags) t (tag) WHERE tag IS NOT NULL
