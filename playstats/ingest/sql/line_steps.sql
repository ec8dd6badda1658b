-- Shared steps on the raw lines, from JSON objects to the clean events that the main load accepts.
objects AS (
    SELECT line_no, file_name, line, try_cast(line AS JSON) AS event
    FROM listen_lines
    WHERE json_valid(line) AND regexp_matches(line, '^[ \t\r\n]*\{')
        -- DuckDB would let trailing commas, NaN and Infinity through.
        AND NOT regexp_matches(regexp_replace(line, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
),
object_parts AS (
    SELECT *, event -> 'track_metadata' AS metadata, event -> '$.track_metadata.additional_info' AS info,
        CASE WHEN regexp_full_match(event ->> 'listened_at', '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN floor(try_cast(event ->> 'listened_at' AS DOUBLE)) END AS seconds
    FROM objects
),
line_fields AS (
    SELECT line_no, file_name,
        event ->> 'user_name' AS user_name,
        CASE WHEN seconds BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(seconds::BIGINT * 1000000) END AS listened_at,
        coalesce(json_type(metadata) = 'OBJECT', false) AS has_metadata,
        coalesce(metadata ->> 'artist_name', '') AS artist_name,
        coalesce(metadata ->> 'track_name', '') AS track_name,
        CASE WHEN json_exists(metadata, 'release_name') THEN metadata ->> 'release_name' ELSE '' END
            AS release_name,
        info ->> 'artist_msid' AS artist_msid,
        info ->> 'recording_msid' AS recording_msid,
        nullif(info ->> 'release_msid', '') AS release_msid,
        info ->> 'release_mbid' AS release_mbid,
        info ->> 'recording_mbid' AS recording_mbid,
        info ->> 'release_group_mbid' AS release_group_mbid,
        info ->> 'track_mbid' AS track_mbid,
        info ->> 'isrc' AS isrc,
        info ->> 'spotify_id' AS spotify_id,
        info ->> 'tracknumber' AS tracknumber,
        CASE WHEN json_type(info, 'tags') = 'ARRAY' THEN info ->> '$.tags[*]' ELSE [] END AS tags
    FROM object_parts
),
records AS (
    SELECT * EXCLUDE (has_metadata)
    FROM line_fields
    WHERE user_name IS NOT NULL AND listened_at IS NOT NULL AND has_metadata
),
clean_lines AS (
    SELECT line_no, file_name, user_name, listened_at, artist_name, track_name, release_name, isrc, spotify_id,
        tags, nullif(regexp_extract(lower(COLUMNS('_m[sb]id$')), ${uuid_pattern}), ''),
        try_cast(regexp_extract(tracknumber, '^[0-9]+$') AS INTEGER) AS tracknumber
    FROM line_fields
),
accepted AS (
    SELECT * FROM clean_lines
    WHERE user_name IS NOT NULL AND listened_at IS NOT NULL
        AND artist_msid IS NOT NULL AND recording_msid IS NOT NULL
)
