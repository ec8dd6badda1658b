WITH descriptions AS (
    SELECT * RENAME (created_at AS valid_from) FROM tracks
    UNION ALL BY NAME
    SELECT * RENAME (received_at AS valid_from) FROM incoming_tracks
    WHERE recording_msid IS NOT NULL AND track_name IS NOT NULL AND artist_msid IS NOT NULL
),
opening AS (
    SELECT recording_msid, offer_no, valid_from,
        struct_pack(track_name, artist_msid, release_msid, recording_mbid, release_group_mbid, isrc, spotify_id,
            tracknumber, track_mbid) AS details
    FROM descriptions
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY recording_msid ORDER BY offer_no NULLS FIRST)
)
SELECT recording_msid, row_number() OVER history AS version_no, details.*, valid_from,
    lead(valid_from) OVER history AS valid_to
FROM opening
WINDOW history AS (PARTITION BY recording_msid ORDER BY offer_no NULLS FIRST)
