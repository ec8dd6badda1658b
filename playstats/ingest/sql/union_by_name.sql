WITH RECURSIVE ${line_steps},
documents AS (
    SELECT line_no AS number, event FROM objects
    UNION ALL
    SELECT event_no, to_json(struct_pack(user_name, listened_at, recording_msid, track_metadata)) FROM staged_events
),
${leaf_steps}
SELECT field_path, filled_count FROM leaves
