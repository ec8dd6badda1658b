WITH ${staged_steps}
SELECT artist_msid, arg_min(artist_name, event_no) AS artist_name FROM staged WHERE artist_msid IS NOT NULL GROUP BY ALL
