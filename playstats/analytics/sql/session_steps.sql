-- Shared steps on "heard", any table of listens: each listen with its session's number.
gaps AS (
    SELECT *, (listened_at <= lag(listened_at) OVER history + INTERVAL 1800 SECONDS) IS NOT TRUE AS opens
    FROM heard
    WINDOW history AS (PARTITION BY user_name ORDER BY listened_at, recording_msid)
),
in_sessions AS (
    SELECT *, (sum(opens::INTEGER) OVER history)::BIGINT AS session_no
    FROM gaps
    WINDOW history AS (PARTITION BY user_name ORDER BY listened_at, recording_msid ROWS UNBOUNDED PRECEDING)
)
