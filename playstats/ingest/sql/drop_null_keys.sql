WITH ${staged_steps}
SELECT event_no AS position, user_name, recording_msid, listened_at
FROM staged
WHERE user_name IS NOT NULL AND recording_msid IS NOT NULL AND listened_at IS NOT NULL
