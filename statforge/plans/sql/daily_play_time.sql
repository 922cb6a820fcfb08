-- Seconds played per day of logout.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM logout_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date,
       CAST((SELECT coalesce(sum(CAST(play_time_sec AS BIGINT)), 0) FROM logout_log o
             WHERE o.log_time >= d AND o.log_time < d + INTERVAL 1 DAY) AS BIGINT) AS value
FROM days
