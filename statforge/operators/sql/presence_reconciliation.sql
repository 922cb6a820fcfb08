-- Presence-table accounts against login-log accounts per day.
WITH span AS (
    SELECT min(f) AS f, max(l) AS l FROM (
        SELECT min(login_date) AS f, max(login_date) AS l FROM daily_unique_login
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM login_log)
), days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
p AS (SELECT DISTINCT login_date AS d, account_idx FROM daily_unique_login WHERE account_idx IS NOT NULL),
g AS (SELECT DISTINCT CAST(log_time AS DATE) AS d, account_idx FROM login_log WHERE log_time IS NOT NULL)
SELECT days.d AS created_date,
    (SELECT count(*) FROM p WHERE p.d = days.d) AS presence_accounts,
    (SELECT count(*) FROM g WHERE g.d = days.d) AS login_accounts,
    (SELECT count(*) FROM (SELECT account_idx FROM p WHERE p.d = days.d EXCEPT SELECT account_idx FROM g WHERE g.d = days.d)) AS only_presence,
    (SELECT count(*) FROM (SELECT account_idx FROM g WHERE g.d = days.d EXCEPT SELECT account_idx FROM p WHERE p.d = days.d)) AS only_login
FROM days
