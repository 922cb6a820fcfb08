-- The ratio of login rows per active account of every day behind the guard on the numerator:
-- '0' without logins, else the two-decimal text, NULL without active accounts or on overflow.
WITH span AS (
    SELECT min(f) AS f, max(l) AS l FROM (
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM login_log
        UNION ALL SELECT min(login_date), max(login_date) FROM daily_unique_login)
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), counts AS (
    SELECT d,
           (SELECT count(*) FROM login_log g WHERE g.log_time >= d AND g.log_time < d + INTERVAL 1 DAY) AS logins,
           (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM daily_unique_login u WHERE u.login_date = d)) AS dau
    FROM days
), hundredths AS (
    SELECT d, logins, dau, CASE WHEN dau > 0 THEN (200 * logins + dau) // (2 * dau) END AS h FROM counts
)
SELECT d AS created_date, CAST(logins AS BIGINT) AS logins, CAST(dau AS BIGINT) AS dau,
       CASE WHEN logins > 0 THEN
            CASE WHEN h <= 9999999 THEN CAST(h // 100 AS VARCHAR) || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') END
            ELSE '0' END AS value
FROM hundredths
