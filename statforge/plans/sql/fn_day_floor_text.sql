-- Every login row with the text start of the day before it: 'yyyy-MM-dd 00:00:00'.
SELECT log_idx, log_time, strftime(log_time - INTERVAL 1 DAY, '%Y-%m-%d') || ' 00:00:00' AS value FROM login_log
