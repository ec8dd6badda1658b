-- The distinct listens of the feed, each with the time at which it first arrived.
SELECT user_name, recording_msid, listened_at, min(received_at) AS received_at
FROM incoming_listens
WHERE user_name IS NOT NULL AND recording_msid IS NOT NULL AND listened_at IS NOT NULL
GROUP BY ALL
