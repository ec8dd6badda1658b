SELECT 'incoming_tracks' AS table_name, offer_no AS row_no, 'recording_msid' AS column_name
FROM incoming_tracks WHERE recording_msid IS NULL
UNION SELECT 'incoming_tracks', offer_no, 'track_name' FROM incoming_tracks WHERE track_name IS NULL
UNION SELECT 'incoming_tracks', offer_no, 'artist_msid' FROM incoming_tracks WHERE artist_msid IS NULL
UNION SELECT 'incoming_listens', arrival_no, 'user_name' FROM incoming_listens WHERE user_name IS NULL
UNION SELECT 'incoming_listens', arrival_no, 'recording_msid' FROM incoming_listens WHERE recording_msid IS NULL
UNION SELECT 'incoming_listens', arrival_no, 'listened_at' FROM incoming_listens WHERE listened_at IS NULL
