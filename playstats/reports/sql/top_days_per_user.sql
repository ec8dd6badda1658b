SELECT user_name AS "user", count(*) AS number_of_listens, listened_at::DATE AS date
FROM listens
GROUP BY user_name, date
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY count(*) DESC, date) <= 3
ORDER BY 1, 2 DESC, 3
