WITH gaps AS (
    SELECT *, (epoch_us(lead(listened_at) OVER history) - epoch_us(listened_at)) // 1000000 AS seconds,
        CASE WHEN seconds <= 1800 THEN seconds END AS gap
    FROM listens
    WINDOW history AS (PARTITION BY user_name ORDER BY listened_at, recording_msid)
),
lengths AS (SELECT recording_msid, quantile_disc(gap, 0.5) AS length FROM gaps WHERE gap > 0 GROUP BY ALL)
SELECT user_name, date_trunc('month', listened_at)::DATE AS listen_month, count(*) AS listen_count,
    count(gap) AS measured_count,
    sum(coalesce(gap, length, (SELECT quantile_disc(gap, 0.5) FROM gaps WHERE gap > 0), 0))::BIGINT AS listening_seconds
FROM gaps LEFT JOIN lengths USING (recording_msid)
GROUP BY ALL
