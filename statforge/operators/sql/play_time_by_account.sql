-- Logout rows and seconds played per account and day.
SELECT CAST(log_time AS DATE) AS created_date, account_idx, count(*) AS logouts,
       CAST(coalesce(sum(play_time_sec), 0) AS BIGINT) AS play_time_sec
FROM logout_log WHERE log_time IS NOT NULL GROUP BY 1, 2
