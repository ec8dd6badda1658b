WITH heard AS (SELECT *, date_trunc('month', listened_at)::DATE AS listen_month FROM listens),
tags AS (
    SELECT listen_month, tag, count(*) AS listen_count, count(DISTINCT user_name) AS listener_count
    FROM heard JOIN track_tags USING (recording_msid)
    GROUP BY ALL
)
SELECT t.*,
    100::DOUBLE * t.listen_count / (SELECT count(*) FROM heard h WHERE h.listen_month = t.listen_month)
        AS percent_of_month,
    coalesce(p.listen_count, 0) AS previous_count
FROM tags t LEFT JOIN tags p ON p.tag = t.tag AND p.listen_month + INTERVAL 1 MONTH = t.listen_month
