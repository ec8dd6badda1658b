WITH links AS (
    SELECT recording_msid, work_mbid, 1 / count(*) OVER (PARTITION BY recording_msid) AS share FROM track_works
)
SELECT work_mbid, count(DISTINCT recording_msid) AS recording_count, count(user_name) AS listen_count,
    count(DISTINCT user_name) AS listener_count,
    coalesce(sum(share) FILTER (user_name IS NOT NULL), 0) AS split_listens
FROM works LEFT JOIN links USING (work_mbid) LEFT JOIN listens USING (recording_msid)
GROUP BY work_mbid
