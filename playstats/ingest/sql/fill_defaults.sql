WITH ${line_steps}
SELECT line_no, artist_name, track_name, release_name, tags FROM line_fields
