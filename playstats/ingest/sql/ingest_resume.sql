WITH ${line_steps}
SELECT user_name, recording_msid, listened_at FROM accepted
EXCEPT
SELECT user_name, recording_msid, listened_at FROM listens
