-- Truncated mean of each day's non-NULL concurrency samples.
WITH span AS (
    SELECT min(CAST(ccu_time AS DATE)) AS f, max(CAST(ccu_time AS DATE)) AS l FROM ccu_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), per_day AS (
    SELECT CAST(ccu_time AS DATE) AS day, sum(ccu_count) AS s, count(ccu_count) AS n
    FROM ccu_log GROUP BY 1
)
SELECT d AS created_date,
       CAST(CASE WHEN n > 0 THEN CAST(s AS BIGINT) // n ELSE 0 END AS BIGINT) AS value
FROM days LEFT JOIN per_day ON per_day.day = days.d
