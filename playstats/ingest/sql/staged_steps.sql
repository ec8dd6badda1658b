-- Shared steps on the staged delivery: its fields as columns, and then cleaned under the bulk load's rules.
staged_fields AS (
    SELECT event_no, user_name, listened_at AS seconds, track_metadata.artist_name, track_metadata.track_name,
        track_metadata.release_name, unnest(track_metadata.additional_info)
    FROM staged_events
),
staged AS (
    SELECT event_no, user_name, release_name, isrc, spotify_id, tags, work_mbids,
        CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(seconds * 1000000) END AS listened_at,
        coalesce(COLUMNS(['artist_name', 'track_name']), ''),
        nullif(regexp_extract(lower(COLUMNS('_msid$|release_group_mbid')), ${uuid_pattern}), ''),
        nullif(regexp_extract(COLUMNS(['recording_mbid', 'release_mbid', 'track_mbid']), ${uuid_pattern}), ''),
        try_cast(regexp_extract(tracknumber, '^[0-9]+$') AS INTEGER) AS tracknumber
    FROM staged_fields
)
