SELECT 'first_song_per_user' AS report, user_name, recording_msid, track_name,
    date_trunc('second', first_listen) AS moment, NULL::BIGINT AS amount, NULL::DOUBLE AS percentage
FROM (${first_track_per_user})
UNION ALL BY NAME
SELECT 'top_10_users' AS report, user_name, listen_count AS amount FROM (${top_users})
UNION ALL BY NAME
SELECT 'users_march_1_2019' AS report, user_count AS amount FROM (${users_on_day})
UNION ALL BY NAME
SELECT 'top_3_days_per_user' AS report, "user" AS user_name, number_of_listens AS amount, date::TIMESTAMP AS moment
FROM (${top_days_per_user})
UNION ALL BY NAME
SELECT 'daily_active_users' AS report, date AS moment, number_active_users AS amount,
    percentage_active_users AS percentage
FROM (${rolling_active_users})
