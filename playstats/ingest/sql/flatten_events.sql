WITH ${staged_steps}
SELECT event_no, s.user_name, listened_at, s.artist_name, s.track_name, s.release_name, f.artist_msid,
    f.recording_msid, nullif(f.release_msid, '') AS release_msid, f.release_mbid, f.recording_mbid,
    f.release_group_mbid, f.track_mbid, f.isrc, f.spotify_id, f.tracknumber, coalesce(f.tags, []) AS tags
FROM staged_fields f JOIN staged s USING (event_no)
