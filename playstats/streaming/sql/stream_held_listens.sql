WITH described AS (
    SELECT recording_msid, min(received_at) AS described_at
    FROM incoming_tracks
    WHERE track_name IS NOT NULL AND artist_msid IS NOT NULL
    GROUP BY ALL
)
SELECT user_name, recording_msid, listened_at, if(described_at IS NULL, 'held', 'released') AS status,
    if(described_at IS NULL, NULL, greatest(received_at, described_at)) AS released_at
FROM (${feed_listens}) ANTI JOIN tracks USING (recording_msid) LEFT JOIN described USING (recording_msid)
