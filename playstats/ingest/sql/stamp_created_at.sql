SELECT release_msid, created_at FROM releases
UNION ALL
SELECT release_msid, TIMESTAMP '2019-06-01' FROM (${load_releases}) WHERE is_new
