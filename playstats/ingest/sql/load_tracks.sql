WITH ${line_steps}
SELECT recording_msid, track_name, artist_msid, release_msid, recording_mbid, release_group_mbid, isrc,
    spotify_id, tracknumber, track_mbid, recording_msid NOT IN (SELECT recording_msid FROM tracks) AS is_new
FROM accepted
QUALIFY row_number() OVER (PARTITION BY recording_msid ORDER BY line_no) = 1
