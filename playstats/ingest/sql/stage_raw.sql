WITH ${line_steps}
SELECT line_no, user_name, listened_at, artist_msid, recording_msid, release_msid FROM clean_lines
