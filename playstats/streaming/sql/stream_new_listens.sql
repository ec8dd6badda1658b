SELECT user_name, recording_msid, listened_at
FROM (${feed_listens}) ANTI JOIN listens USING (user_name, recording_msid, listened_at)
