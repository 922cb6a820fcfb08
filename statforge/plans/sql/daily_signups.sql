-- Signup rows per day of the signup log's span.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM signup_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date,
       (SELECT count(*) FROM signup_log s WHERE s.log_time >= d AND s.log_time < d + INTERVAL 1 DAY) AS value
FROM days
