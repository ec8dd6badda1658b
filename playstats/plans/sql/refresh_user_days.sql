SELECT user_name, listened_at::DATE AS date, count(created_at) AS listens_before, count(*) AS listens_after,
    if(listens_before = 0, 'insert', 'update') AS action
FROM (FROM listens UNION ALL BY NAME FROM (${stream_new_listens}))
GROUP BY user_name, date
HAVING listens_after > listens_before
