WITH offered AS (
    SELECT recording_msid,
        arg_min(nullif(recording_mbid, ''), offer_no) AS recording_mbid,
        arg_min(nullif(release_group_mbid, ''), offer_no) AS release_group_mbid,
        arg_min(nullif(isrc, ''), offer_no) AS isrc,
        arg_min(nullif(spotify_id, ''), offer_no) AS spotify_id,
        arg_min(tracknumber, offer_no) AS tracknumber,
        arg_min(nullif(track_mbid, ''), offer_no) AS track_mbid
    FROM incoming_tracks
    GROUP BY recording_msid
)
SELECT recording_msid,
    coalesce(t.recording_mbid, o.recording_mbid) AS recording_mbid,
    coalesce(t.release_group_mbid, o.release_group_mbid) AS release_group_mbid,
    coalesce(t.isrc, o.isrc) AS isrc,
    coalesce(t.spotify_id, o.spotify_id) AS spotify_id,
    coalesce(t.tracknumber, o.tracknumber) AS tracknumber,
    coalesce(t.track_mbid, o.track_mbid) AS track_mbid,
    (t.recording_mbid IS NULL AND o.recording_mbid IS NOT NULL)::INTEGER
        + (t.release_group_mbid IS NULL AND o.release_group_mbid IS NOT NULL)::INTEGER
        + (t.isrc IS NULL AND o.isrc IS NOT NULL)::INTEGER
        + (t.spotify_id IS NULL AND o.spotify_id IS NOT NULL)::INTEGER
        + (t.tracknumber IS NULL AND o.tracknumber IS NOT NULL)::INTEGER
        + (t.track_mbid IS NULL AND o.track_mbid IS NOT NULL)::INTEGER AS filled_count
FROM tracks t JOIN offered o USING (recording_msid)
WHERE filled_count > 0
