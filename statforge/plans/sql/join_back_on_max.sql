-- Samples of the measured day whose count equals the day's largest count.
WITH span AS (
    SELECT max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
), run AS (
    SELECT CAST(l - INTERVAL 1 DAY AS TIMESTAMP) AS s, CAST(l AS TIMESTAMP) AS e,
           CAST(l AS TIMESTAMP) + INTERVAL 6 HOUR AS now
    FROM span
)
SELECT ccu_time, world_id, ccu_count FROM ccu_log c, run
WHERE c.ccu_time >= run.s AND c.ccu_time < run.e
  AND c.ccu_count = (SELECT max(c2.ccu_count) FROM ccu_log c2
                     WHERE c2.ccu_time >= run.s AND c2.ccu_time < run.e)
