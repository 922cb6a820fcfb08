-- Closure-log rows from the start of the measured day up to the 06:00 run time.
WITH span AS (
    SELECT max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
), run AS (
    SELECT CAST(l - INTERVAL 1 DAY AS TIMESTAMP) AS s, CAST(l AS TIMESTAMP) AS e,
           CAST(l AS TIMESTAMP) + INTERVAL 6 HOUR AS now
    FROM span
)
SELECT log_idx, log_time, account_idx, log_type FROM withdrawal_log, run
WHERE log_time >= run.s AND log_time < run.now
