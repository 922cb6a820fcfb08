-- Characters created per day.
WITH span AS (
    SELECT min(CAST(create_time AS DATE)) AS f, max(CAST(create_time AS DATE)) AS l FROM effective_signup_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date,
       (SELECT count(*) FROM effective_signup_log e
        WHERE e.create_time >= d AND e.create_time < d + INTERVAL 1 DAY) AS value
FROM days
