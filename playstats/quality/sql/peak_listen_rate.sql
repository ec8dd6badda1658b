WITH hours AS (
    SELECT user_name, count(*) OVER last_hour AS peak_listens, listened_at AS peak_end
    FROM listens
    WINDOW last_hour AS (
        PARTITION BY user_name ORDER BY epoch_us(listened_at) RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW
    )
)
SELECT DISTINCT ON (user_name) * FROM hours ORDER BY user_name, peak_listens DESC, peak_end
