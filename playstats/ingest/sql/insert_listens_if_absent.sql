WITH checked AS (
    SELECT DISTINCT arrival_no, user_name, recording_msid, listened_at,
        CASE WHEN user_name IS NULL OR recording_msid IS NULL OR listened_at IS NULL THEN 'missing_required'
            WHEN created_at IS NOT NULL THEN 'already_stored'
            WHEN recording_msid NOT IN (SELECT recording_msid FROM tracks) THEN 'unknown_track' END AS refusal
    FROM incoming_listens LEFT JOIN listens USING (user_name, recording_msid, listened_at)
)
SELECT arrival_no,
    coalesce(refusal, if(arrival_no = min(arrival_no) OVER same_key, 'inserted', 'duplicate')) AS outcome
FROM checked
WINDOW same_key AS (PARTITION BY user_name, recording_msid, listened_at)
