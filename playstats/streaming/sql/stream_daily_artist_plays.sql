SELECT artist_msid, listened_at::DATE AS date, count(*) AS listen_count,
    count(*) FILTER (received_at > listened_at + INTERVAL 24 HOURS) AS late_count
FROM (${feed_listens}) JOIN tracks USING (recording_msid)
GROUP BY artist_msid, date
