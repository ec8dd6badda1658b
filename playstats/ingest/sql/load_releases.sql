WITH ${staged_steps}
SELECT release_msid, release_mbid, release_name, release_msid NOT IN (SELECT release_msid FROM releases) AS is_new
FROM staged
WHERE release_msid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY release_msid ORDER BY event_no) = 1
