-- Hourly concurrency per world for the day after the latest sample: the same hour a week before
-- (or the mean of that hour over the last seven days) scaled by the last seven days' mean hourly
-- level over that of the seven days before.
WITH last AS (
    SELECT max(CAST(ccu_time AS DATE)) AS l FROM ccu_log
), hourly AS (
    SELECT world_id, CAST(ccu_time AS DATE) AS day, CAST(hour(ccu_time) AS INTEGER) AS hour_of_day,
           avg(ccu_count) AS mean_ccu
    FROM ccu_log, last
    WHERE ccu_count IS NOT NULL AND ccu_time >= l - INTERVAL 13 DAY AND ccu_time < l + INTERVAL 1 DAY
    GROUP BY 1, 2, 3
), same_hour AS (
    SELECT world_id, hour_of_day, avg(mean_ccu) AS week_mean,
           avg(CASE WHEN day = l - INTERVAL 6 DAY THEN mean_ccu END) AS week_ago
    FROM hourly, last WHERE day >= l - INTERVAL 6 DAY GROUP BY 1, 2
), levels AS (
    SELECT world_id,
           avg(CASE WHEN day >= l - INTERVAL 6 DAY THEN mean_ccu END) AS level_recent,
           avg(CASE WHEN day < l - INTERVAL 6 DAY THEN mean_ccu END) AS level_before
    FROM hourly, last GROUP BY 1
), parts AS (
    SELECT CAST(l + INTERVAL 1 DAY AS DATE) AS forecast_date, s.world_id, s.hour_of_day,
           coalesce(s.week_ago, s.week_mean) AS base_ccu,
           CASE WHEN level_before > 0 THEN level_recent / level_before ELSE 1.0 END AS trend
    FROM same_hour s LEFT JOIN levels v ON s.world_id IS NOT DISTINCT FROM v.world_id, last
)
SELECT forecast_date, world_id, hour_of_day, base_ccu, trend, base_ccu * trend AS forecast_ccu FROM parts
