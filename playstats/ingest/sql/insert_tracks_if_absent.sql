WITH checked AS (
    SELECT offer_no, recording_msid,
        CASE WHEN recording_msid IS NULL OR track_name IS NULL OR artist_msid IS NULL THEN 'missing_required'
            WHEN recording_msid IN (SELECT recording_msid FROM tracks) THEN 'already_stored'
            WHEN artist_msid NOT IN (SELECT artist_msid FROM artists) THEN 'unknown_artist'
            WHEN release_msid IS NOT NULL AND release_msid NOT IN (SELECT release_msid FROM releases)
                THEN 'unknown_release' END AS refusal
    FROM incoming_tracks
)
SELECT offer_no, recording_msid,
    coalesce(refusal, if(offer_no = min(offer_no) OVER same_key, 'inserted', 'duplicate')) AS outcome
FROM checked
WINDOW same_key AS (PARTITION BY recording_msid, refusal)
