-- Samples, mean and largest count per hour of day over all non-NULL samples.
SELECT CAST(hour(ccu_time) AS INTEGER) AS hour_of_day, count(*) AS samples, avg(ccu_count) AS mean_ccu,
       CAST(max(ccu_count) AS BIGINT) AS max_ccu
FROM ccu_log WHERE ccu_time IS NOT NULL AND ccu_count IS NOT NULL GROUP BY 1
