-- Signups (2), payers (4), revenue (5), play time (12) and logins (16) per day by location
-- and store with -1 rollups; the -1, -1 row exists for every day and type.
WITH span AS (
    SELECT min(f) AS f, max(l) AS l FROM (
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM signup_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM purchase_cash_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM logout_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM login_log)
), days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
ev AS (
    SELECT 2 AS type, CAST(log_time AS DATE) AS d, location, app_store, NULL::BIGINT AS acc, 1 AS one, NULL::BIGINT AS amount FROM signup_log WHERE log_time IS NOT NULL
    UNION ALL SELECT 4, CAST(log_time AS DATE), location, app_store, account_idx, 1, NULL FROM purchase_cash_log WHERE log_time IS NOT NULL
    UNION ALL SELECT 5, CAST(log_time AS DATE), location, app_store, NULL, 1, real_price FROM purchase_cash_log WHERE log_time IS NOT NULL
    UNION ALL SELECT 12, CAST(log_time AS DATE), location, app_store, NULL, 1, play_time_sec FROM logout_log WHERE log_time IS NOT NULL
    UNION ALL SELECT 16, CAST(log_time AS DATE), location, app_store, NULL, 1, NULL FROM login_log WHERE log_time IS NOT NULL
), grouped AS (
    SELECT d, type,
        CASE WHEN grouping(location) = 1 THEN -1 ELSE location END AS location,
        CASE WHEN grouping(app_store) = 1 THEN -1 ELSE app_store END AS app_store,
        CAST(CASE WHEN type IN (2, 16) THEN count(*)
                  WHEN type = 4 THEN count(DISTINCT acc) + max(CASE WHEN acc IS NULL THEN 1 ELSE 0 END)
                  ELSE coalesce(sum(amount), 0) END AS BIGINT) AS value
    FROM ev GROUP BY GROUPING SETS ((d, type, location, app_store), (d, type, location), (d, type, app_store), (d, type))
)
SELECT days.d AS created_date, t.type, -1 AS location, -1 AS app_store, coalesce(g.value, 0) AS value
FROM days CROSS JOIN (VALUES (2), (4), (5), (12), (16)) t(type)
LEFT JOIN grouped g ON g.d = days.d AND g.type = t.type AND g.location = -1 AND g.app_store = -1
UNION ALL
SELECT d, type, location, app_store, value FROM grouped
WHERE NOT (location IS NOT DISTINCT FROM -1 AND app_store IS NOT DISTINCT FROM -1)
