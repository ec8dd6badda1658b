WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_name) AS size FROM listens)
SELECT a.user_name, b.user_name AS same_as, count(*) AS shared_listens,
    100::DOUBLE * count(*) / least(a.size, b.size) AS percent_shared
FROM sized a JOIN sized b USING (recording_msid, listened_at)
WHERE b.user_name < a.user_name
GROUP BY a.user_name, b.user_name, a.size, b.size
HAVING shared_listens >= 10 AND percent_shared >= 50
QUALIFY row_number() OVER (PARTITION BY a.user_name ORDER BY b.user_name) = 1
