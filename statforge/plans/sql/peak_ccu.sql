-- Largest non-NULL concurrency sample per day.
WITH span AS (
    SELECT min(CAST(ccu_time AS DATE)) AS f, max(CAST(ccu_time AS DATE)) AS l FROM ccu_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date,
       CAST((SELECT coalesce(max(ccu_count), 0) FROM ccu_log c
             WHERE c.ccu_time >= d AND c.ccu_time < d + INTERVAL 1 DAY) AS BIGINT) AS value
FROM days
