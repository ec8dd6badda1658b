SELECT user_name AS "user", listen_count AS number_of_listens, date FROM (${count_by_user_day}) ORDER BY 1, 2 DESC, 3
