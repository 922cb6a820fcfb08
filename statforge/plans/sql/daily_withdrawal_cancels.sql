-- Closure-cancellation rows (log_type 0) per day.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM withdrawal_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date,
       (SELECT count(*) FROM withdrawal_log w
        WHERE w.log_type = 0 AND w.log_time >= d AND w.log_time < d + INTERVAL 1 DAY) AS value
FROM days
