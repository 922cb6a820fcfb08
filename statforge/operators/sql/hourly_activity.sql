-- Logins, distinct accounts and revenue for each hour of each day.
WITH span AS (
    SELECT min(f) AS f, max(l) AS l FROM (
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM login_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM purchase_cash_log)
), days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
grid AS (SELECT d, CAST(h AS INTEGER) AS h FROM days CROSS JOIN range(24) t(h)),
lg AS (SELECT CAST(log_time AS DATE) AS d, hour(log_time) AS h, count(*) AS logins, count(DISTINCT account_idx) AS accounts
       FROM login_log WHERE log_time IS NOT NULL GROUP BY 1, 2),
rv AS (SELECT CAST(log_time AS DATE) AS d, hour(log_time) AS h, sum(real_price) AS revenue
       FROM purchase_cash_log WHERE log_time IS NOT NULL GROUP BY 1, 2)
SELECT grid.d AS created_date, grid.h AS hour_of_day, coalesce(logins, 0) AS logins,
       coalesce(accounts, 0) AS accounts, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM grid LEFT JOIN lg ON lg.d = grid.d AND lg.h = grid.h LEFT JOIN rv ON rv.d = grid.d AND rv.h = grid.h
