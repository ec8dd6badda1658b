SELECT * FROM (${page_tracks}) ORDER BY recording_msid LIMIT 10000 OFFSET 0
