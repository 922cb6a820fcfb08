-- Login rows per day.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM login_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date,
       (SELECT count(*) FROM login_log g WHERE g.log_time >= d AND g.log_time < d + INTERVAL 1 DAY) AS value
FROM days
