WITH marked AS (
    SELECT *, EXISTS (FROM erasure_requests r WHERE r.user_name = listens.user_name) AS erased FROM listens
)
SELECT date_trunc('month', listened_at)::DATE AS listen_month, count(*) AS rows_before,
    count(*) FILTER (erased) AS rows_erased, count(DISTINCT user_name) FILTER (erased) AS users_erased,
    count(*) FILTER (NOT erased) AS rows_after, count(DISTINCT user_name) FILTER (NOT erased) AS users_after,
    bool_or(erased) AS rewritten
FROM marked
GROUP BY ALL
