-- Largest concurrency sample and latest sample time of the measured day.
WITH span AS (
    SELECT max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
), run AS (
    SELECT CAST(l - INTERVAL 1 DAY AS TIMESTAMP) AS s, CAST(l AS TIMESTAMP) AS e,
           CAST(l AS TIMESTAMP) + INTERVAL 6 HOUR AS now
    FROM span
)
SELECT CAST(max(ccu_count) AS BIGINT) AS max_count, max(ccu_time) AS max_time FROM ccu_log, run
WHERE ccu_time >= run.s AND ccu_time < run.e
