-- Distinct accounts with any purchase row per day.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM purchase_cash_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), groups AS (
    SELECT CAST(log_time AS DATE) AS day, account_idx FROM purchase_cash_log
    WHERE log_time IS NOT NULL GROUP BY 1, 2
), per_day AS (
    SELECT day, count(*) AS n FROM groups GROUP BY day
)
SELECT d AS created_date, CAST(coalesce(n, 0) AS BIGINT) AS value
FROM days LEFT JOIN per_day ON per_day.day = days.d
