SELECT date, 100::DOUBLE * user_count / all_users AS percent_of_users FROM (${attach_total})
