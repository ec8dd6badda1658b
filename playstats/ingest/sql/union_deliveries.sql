WITH ${line_steps}, ${staged_steps}
SELECT 'listen_lines' AS source, line_no AS source_no, event ->> 'user_name' AS user_name,
    info ->> 'recording_msid' AS recording_msid, info ->> 'tracknumber' AS tracknumber,
    CASE WHEN json_type(info, 'duration_ms') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(info ->> 'duration_ms' AS BIGINT) END AS duration_ms,
    info ->> '$.player.name' AS player_name
FROM object_parts
UNION ALL
SELECT 'staged_events', event_no, user_name, recording_msid, tracknumber, NULL, NULL FROM staged_fields
