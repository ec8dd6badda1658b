SELECT * FROM listens WHERE listened_at::DATE = DATE '2019-03-01'
