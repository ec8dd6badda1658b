WITH titles AS (
    SELECT artist_msid, recording_msid,
        translate(trim(track_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS title
    FROM tracks
    WHERE length(title) >= 5
),
pairs AS (
    SELECT a.artist_msid, a.recording_msid AS recording_msid_a, b.recording_msid AS recording_msid_b,
        string_split(a.title, '') AS x, string_split(b.title, '') AS y,
        list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(x, y)], true) AS place
    FROM titles a JOIN titles b ON a.artist_msid = b.artist_msid AND a.recording_msid < b.recording_msid
    WHERE abs(length(a.title) - length(b.title)) <= 1
)
-- DuckDB's own edit distance counts bytes, so the code points after the first difference are compared instead.
SELECT artist_msid, recording_msid_a, recording_msid_b, (x <> y)::INTEGER AS edit_count
FROM pairs
WHERE x = y OR x[place + 1:] = y[place + 1:] OR x[place + 1:] = y[place:] OR x[place:] = y[place + 1:]
