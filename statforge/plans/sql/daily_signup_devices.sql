-- Distinct device keys among each day's signups, NULL being one more key.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM signup_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), per_day AS (
    SELECT CAST(log_time AS DATE) AS day,
           count(DISTINCT device_key) + max(CASE WHEN device_key IS NULL THEN 1 ELSE 0 END) AS n
    FROM signup_log WHERE log_time IS NOT NULL GROUP BY 1
)
SELECT d AS created_date, CAST(coalesce(n, 0) AS BIGINT) AS value
FROM days LEFT JOIN per_day ON per_day.day = days.d
