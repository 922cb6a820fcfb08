-- Samples, truncated mean, peak and latest peak time per world and day with samples.
WITH s AS (SELECT CAST(ccu_time AS DATE) AS d, world_id, ccu_time, ccu_count FROM ccu_log WHERE ccu_time IS NOT NULL),
agg AS (SELECT d, world_id, count(*) AS samples, sum(ccu_count) AS total, count(ccu_count) AS n, max(ccu_count) AS peak
        FROM s GROUP BY 1, 2),
pk AS (SELECT s.d, s.world_id, max(s.ccu_time) AS t FROM s JOIN agg ON s.d = agg.d AND s.world_id IS NOT DISTINCT FROM agg.world_id AND s.ccu_count = agg.peak GROUP BY 1, 2)
SELECT agg.d AS created_date, agg.world_id, samples,
       CAST(CASE WHEN n > 0 THEN CAST(total AS BIGINT) // n ELSE 0 END AS BIGINT) AS avg_ccu,
       CAST(coalesce(peak, 0) AS BIGINT) AS peak_ccu,
       coalesce(pk.t, CAST(agg.d AS TIMESTAMP)) AS peak_ccu_time
FROM agg LEFT JOIN pk ON pk.d = agg.d AND pk.world_id IS NOT DISTINCT FROM agg.world_id
