-- Every sample equal to its day's largest count.
WITH s AS (SELECT CAST(ccu_time AS DATE) AS d, * FROM ccu_log WHERE ccu_time IS NOT NULL)
SELECT s.d AS created_date, s.ccu_time, s.world_id, s.ccu_count
FROM s WHERE s.ccu_count = (SELECT max(ccu_count) FROM s s2 WHERE s2.d = s.d)
