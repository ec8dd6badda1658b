WITH fans AS (
    SELECT user_name, artist_msid
    FROM listens JOIN tracks USING (recording_msid)
    GROUP BY user_name, artist_msid
    QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY count(*) DESC, artist_msid) <= 10
),
counted AS (SELECT *, count(*) OVER (PARTITION BY artist_msid) AS fan_count FROM fans),
pairs AS (
    SELECT a.artist_msid, b.artist_msid AS similar_artist_msid, count(*) AS shared_fans,
        count(*) / (a.fan_count + b.fan_count - count(*)) AS similarity
    FROM counted a JOIN counted b ON a.user_name = b.user_name AND a.artist_msid <> b.artist_msid
    GROUP BY a.artist_msid, b.artist_msid, a.fan_count, b.fan_count
    HAVING count(*) >= 2
)
SELECT artist_msid, (row_number() OVER best)::INTEGER AS position, similar_artist_msid, shared_fans, similarity
FROM pairs
WINDOW best AS (PARTITION BY artist_msid ORDER BY similarity DESC, shared_fans DESC, similar_artist_msid)
QUALIFY position <= 5
