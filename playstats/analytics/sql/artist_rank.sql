WITH RECURSIVE heard AS (
    SELECT user_name, listened_at, recording_msid, artist_msid FROM listens JOIN tracks USING (recording_msid)
),
${session_steps},
moves AS (
    SELECT user_name, artist_msid AS source, lead(artist_msid) OVER session AS target
    FROM in_sessions
    WINDOW session AS (PARTITION BY user_name, session_no ORDER BY listened_at, recording_msid)
),
edges AS MATERIALIZED (
    SELECT source, target,
        count(DISTINCT user_name) / sum(count(DISTINCT user_name)) OVER (PARTITION BY source) AS share
    FROM moves
    WHERE source <> target
    GROUP BY source, target
),
nodes AS MATERIALIZED (
    SELECT node, count(*) OVER () AS size FROM (SELECT source AS node FROM edges UNION SELECT target FROM edges)
),
scores (iteration, node, score) AS (
    SELECT 0, node, 1 / size FROM nodes
    UNION ALL
    SELECT iteration + 1, node, 0.15 / size + 0.85 * (coalesce(inflow, 0) + stranded / size)
    FROM (
        SELECT *, sum(if(node IN (SELECT source FROM edges), 0, score)) OVER () AS stranded FROM scores
    )
    JOIN nodes USING (node)
    LEFT JOIN (
        SELECT target AS node, sum(score * share) AS inflow FROM scores JOIN edges ON node = source GROUP BY target
    ) USING (node)
    WHERE iteration < 20
)
SELECT node AS artist_msid, score FROM scores WHERE iteration = 20
