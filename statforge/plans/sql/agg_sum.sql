-- Revenue of the measured day; NULL prices skipped, 0 when there is none.
WITH span AS (
    SELECT max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
), run AS (
    SELECT CAST(l - INTERVAL 1 DAY AS TIMESTAMP) AS s, CAST(l AS TIMESTAMP) AS e,
           CAST(l AS TIMESTAMP) + INTERVAL 6 HOUR AS now
    FROM span
)
SELECT CAST(coalesce(sum(real_price), 0) AS BIGINT) AS value FROM purchase_cash_log, run
WHERE log_time >= run.s AND log_time < run.e
