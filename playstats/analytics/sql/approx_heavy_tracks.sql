SELECT recording_msid, count(*) AS listen_estimate, (sum(count(*)) OVER ())::BIGINT AS total_listens
FROM listens
GROUP BY recording_msid
QUALIFY 1000 * listen_estimate >= total_listens
