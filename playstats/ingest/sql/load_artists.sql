WITH ${staged_steps}
SELECT artist_msid, artist_name, created_at FROM artists
UNION ALL
SELECT artist_msid, arg_min(artist_name, event_no), TIMESTAMP '2019-06-01'
FROM staged ANTI JOIN artists USING (artist_msid)
WHERE artist_msid IS NOT NULL
GROUP BY artist_msid
