WITH ${line_steps},
respelled AS (
    SELECT line_no,
        nullif(regexp_extract(
            regexp_replace(lower(trim(COLUMNS('_msid$'), ' ')), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5'),
            ${uuid_pattern}
        ), '')
    FROM line_fields
),
repaired AS (
    SELECT line_no, c.user_name,
        coalesce(r.recording_msid, nullif(regexp_extract(lower(event ->> 'recording_msid'), ${uuid_pattern}), ''))
            AS recording_msid,
        coalesce(c.listened_at, make_timestamp(
            try_cast(regexp_extract(event ->> 'listened_at', '^[0-9]{13}$') AS BIGINT) // 1000 * 1000000
        )) AS listened_at,
        r.artist_msid,
        if(c.listened_at IS NULL, ['time_in_milliseconds'], [])
            || if(c.artist_msid IS NULL, ['artist_key_respelled'], [])
            || if(c.recording_msid IS NULL AND r.recording_msid IS NOT NULL, ['recording_key_respelled'], [])
            || if(r.recording_msid IS NULL, ['recording_key_from_top_level'], []) AS repairs
    FROM clean_lines c JOIN respelled r USING (line_no) JOIN objects USING (line_no)
)
SELECT * FROM repaired WHERE COLUMNS(*) IS NOT NULL AND len(repairs) > 0
    AND (NOT list_contains(repairs, 'recording_key_from_top_level') OR line_no IN (
        SELECT line_no
        FROM repaired JOIN (SELECT line_no, track_name FROM clean_lines) USING (line_no)
        JOIN (
            SELECT recording_msid, artist_msid, track_name FROM tracks
            UNION SELECT recording_msid, artist_msid, track_name FROM accepted
        ) USING (recording_msid, artist_msid, track_name)
    ))
