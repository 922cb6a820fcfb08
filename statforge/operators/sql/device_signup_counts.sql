-- Signup rows per device key and day, over the signup log's span.
SELECT CAST(log_time AS DATE) AS created_date, device_key, count(*) AS signups
FROM signup_log WHERE log_time IS NOT NULL GROUP BY 1, 2
