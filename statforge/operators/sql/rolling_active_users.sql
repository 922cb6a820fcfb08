-- Distinct accounts (NULL one value) present in the day, last 7 and last 30 days, per day.
WITH span AS (SELECT min(CAST(login_date AS DATE)) AS f, max(CAST(login_date AS DATE)) AS l FROM daily_unique_login), days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
c AS (
    SELECT d,
        (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM daily_unique_login u WHERE u.login_date = d)) AS dau,
        (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM daily_unique_login u WHERE u.login_date BETWEEN d - 6 AND d)) AS wau,
        (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM daily_unique_login u WHERE u.login_date BETWEEN d - 29 AND d)) AS mau
    FROM days
)
SELECT d AS created_date, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS stickiness FROM c
