-- Every login row with the start of the day before it, as a timestamp.
SELECT log_idx, log_time, CAST(CAST(log_time - INTERVAL 1 DAY AS DATE) AS TIMESTAMP) AS value FROM login_log
