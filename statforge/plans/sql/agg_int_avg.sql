-- Truncated mean of the measured day's non-NULL concurrency samples; 0 when there is none.
WITH span AS (
    SELECT max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
), run AS (
    SELECT CAST(l - INTERVAL 1 DAY AS TIMESTAMP) AS s, CAST(l AS TIMESTAMP) AS e,
           CAST(l AS TIMESTAMP) + INTERVAL 6 HOUR AS now
    FROM span
)
SELECT CAST(CASE WHEN count(ccu_count) > 0 THEN CAST(sum(ccu_count) AS BIGINT) // count(ccu_count) ELSE 0 END AS BIGINT)
       AS value
FROM ccu_log, run
WHERE ccu_time >= run.s AND ccu_time < run.e
