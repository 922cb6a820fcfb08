-- Accounts per number of login rows, per day.
WITH per AS (SELECT CAST(log_time AS DATE) AS d, account_idx, count(*) AS n FROM login_log WHERE log_time IS NOT NULL GROUP BY 1, 2)
SELECT d AS created_date, n AS logins_per_account, count(*) AS accounts FROM per GROUP BY 1, 2
