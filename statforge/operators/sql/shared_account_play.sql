-- Overlaps of every two sessions of an account on different devices, merged to the moments they cover.
WITH p AS (
    SELECT DISTINCT session_id, i.account_idx, i.device_key, i.log_time AS a, o.log_time AS b
    FROM session_log s JOIN login_log i ON i.log_idx = login_log_idx JOIN logout_log o ON o.log_idx = logout_log_idx
    WHERE o.log_time > i.log_time AND i.device_key <> ''
), x AS (
    SELECT p.account_idx, p.device_key, greatest(p.a, q.a) AS a, least(p.b, q.b) AS b
    FROM p JOIN p q ON p.account_idx = q.account_idx AND p.device_key <> q.device_key AND p.a < q.b AND q.a < p.b
), r AS (
    SELECT *, max(b) OVER (PARTITION BY account_idx ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far FROM x
)
SELECT account_idx, count(DISTINCT device_key) AS devices, min(a) AS first_shared,
       CAST(sum(CASE WHEN so_far IS NULL OR so_far < b THEN epoch_us(b) - epoch_us(greatest(a, coalesce(so_far, a))) ELSE 0 END) // 1000000 AS BIGINT) AS shared_sec
FROM r GROUP BY 1
