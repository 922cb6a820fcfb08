-- Seconds played per logout date (including a NULL date for rows without a time), summed in 64 bits.
SELECT CAST(log_time AS DATE) AS created_date, sum(CAST(play_time_sec AS BIGINT)) AS value
FROM logout_log GROUP BY 1
