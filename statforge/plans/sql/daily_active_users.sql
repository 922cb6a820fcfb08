-- Distinct accounts per presence date, a NULL account being one more value.
WITH span AS (
    SELECT min(login_date) AS f, max(login_date) AS l FROM daily_unique_login
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), groups AS (
    SELECT login_date, account_idx FROM daily_unique_login GROUP BY login_date, account_idx
), per_day AS (
    SELECT login_date, count(*) AS n FROM groups GROUP BY login_date
)
SELECT d AS created_date, CAST(coalesce(n, 0) AS BIGINT) AS value
FROM days LEFT JOIN per_day ON per_day.login_date = days.d
