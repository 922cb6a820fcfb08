-- Every login row with its time one calendar day earlier.
SELECT log_idx, log_time, log_time - INTERVAL 1 DAY AS value FROM login_log
