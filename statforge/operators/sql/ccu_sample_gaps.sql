-- Consecutive distinct sample times of a world more than one hour apart.
WITH t AS (SELECT DISTINCT world_id, ccu_time FROM ccu_log WHERE ccu_time IS NOT NULL AND world_id IS NOT NULL),
p AS (SELECT world_id, lag(ccu_time) OVER (PARTITION BY world_id ORDER BY ccu_time) AS gap_start, ccu_time AS gap_end FROM t)
SELECT world_id, gap_start, gap_end, CAST((epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS BIGINT) AS gap_minutes
FROM p WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 1 HOUR
