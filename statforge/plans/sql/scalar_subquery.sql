-- Signup rows before the end of the measured day, as one value.
WITH span AS (
    SELECT max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
), run AS (
    SELECT CAST(l - INTERVAL 1 DAY AS TIMESTAMP) AS s, CAST(l AS TIMESTAMP) AS e,
           CAST(l AS TIMESTAMP) + INTERVAL 6 HOUR AS now
    FROM span
)
SELECT (SELECT count(*) FROM signup_log s WHERE s.log_time < run.e) AS value FROM run
