-- Stored daily totals (latest refresh per day and type) that differ from a fresh midnight-run
-- computation, and totals not stored, over the days from the first to the latest stored day.
WITH span AS (
    SELECT min(created_date) AS f, max(created_date) AS l FROM game_stat WHERE location = -1 AND app_store = -1
), days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
c AS (
    SELECT d,
        (SELECT count(*) FROM signup_log s WHERE s.log_time < d + INTERVAL 1 DAY) AS v1,
        (SELECT count(*) FROM signup_log s WHERE s.log_time >= d AND s.log_time < d + INTERVAL 1 DAY) AS v2,
        (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM daily_unique_login u WHERE u.login_date = d)) AS v3,
        (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM purchase_cash_log p
            WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY)) AS v4,
        (SELECT CAST(coalesce(sum(real_price), 0) AS BIGINT) FROM purchase_cash_log p
            WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY) AS v5,
        (SELECT CASE WHEN count(ccu_count) > 0 THEN CAST(sum(ccu_count) AS BIGINT) // count(ccu_count) ELSE 0 END
            FROM ccu_log c WHERE c.ccu_time >= d AND c.ccu_time < d + INTERVAL 1 DAY) AS v6,
        (SELECT coalesce(max(ccu_count), 0) FROM ccu_log c WHERE c.ccu_time >= d AND c.ccu_time < d + INTERVAL 1 DAY) AS v7,
        coalesce((SELECT max(c.ccu_time) FROM ccu_log c WHERE c.ccu_time >= d AND c.ccu_time < d + INTERVAL 1 DAY
              AND c.ccu_count = (SELECT max(c2.ccu_count) FROM ccu_log c2
                                 WHERE c2.ccu_time >= d AND c2.ccu_time < d + INTERVAL 1 DAY)),
                 CAST(d AS TIMESTAMP)) AS v8,
        (SELECT count(*) FROM withdrawal_log w WHERE w.log_type = 1 AND w.log_time >= d AND w.log_time < d + INTERVAL 1 DAY) AS v9,
        (SELECT count(*) FROM withdrawal_log w WHERE w.log_type = 0 AND w.log_time >= d AND w.log_time < d + INTERVAL 1 DAY) AS v10,
        (SELECT count(*) FROM (SELECT DISTINCT device_key FROM signup_log s
            WHERE s.log_time >= d AND s.log_time < d + INTERVAL 1 DAY)) AS v11,
        (SELECT CAST(coalesce(sum(play_time_sec), 0) AS BIGINT) FROM logout_log o
            WHERE o.log_time >= d AND o.log_time < d + INTERVAL 1 DAY) AS v12,
        (SELECT count(*) FROM effective_signup_log e WHERE e.create_time >= d AND e.create_time < d + INTERVAL 1 DAY) AS v15,
        (SELECT count(*) FROM login_log g WHERE g.log_time >= d AND g.log_time < d + INTERVAL 1 DAY) AS v16
    FROM days
), h AS (
    SELECT *,
        CASE WHEN v3 > 0 THEN (200 * v16 + v3) // (2 * v3) END AS h13,
        CASE WHEN v16 > 0 THEN (200 * v12 + 60 * v16) // (120 * v16) END AS h14
    FROM c
), fresh AS (
    SELECT d, t.type, CASE t.type
        WHEN 1 THEN CAST(v1 AS VARCHAR) WHEN 2 THEN CAST(v2 AS VARCHAR) WHEN 3 THEN CAST(v3 AS VARCHAR)
        WHEN 4 THEN CAST(v4 AS VARCHAR) WHEN 5 THEN CAST(v5 AS VARCHAR) WHEN 6 THEN CAST(v6 AS VARCHAR)
        WHEN 7 THEN CAST(v7 AS VARCHAR) WHEN 8 THEN strftime(v8, '%Y-%m-%d %H:%M:%S.%f')
        WHEN 9 THEN CAST(v9 AS VARCHAR) WHEN 10 THEN CAST(v10 AS VARCHAR) WHEN 11 THEN CAST(v11 AS VARCHAR)
        WHEN 12 THEN CAST(v12 AS VARCHAR)
        WHEN 13 THEN CASE WHEN v16 > 0 THEN CASE WHEN h13 <= 9999999
            THEN CAST(h13 // 100 AS VARCHAR) || '.' || lpad(CAST(h13 % 100 AS VARCHAR), 2, '0') END ELSE '0' END
        WHEN 14 THEN CASE WHEN v12 > 0 THEN CASE WHEN h14 <= 9999999
            THEN CAST(h14 // 100 AS VARCHAR) || '.' || lpad(CAST(h14 % 100 AS VARCHAR), 2, '0') END ELSE '0' END
        WHEN 15 THEN CAST(v15 AS VARCHAR) WHEN 16 THEN CAST(v16 AS VARCHAR) END AS fresh_value
    FROM h CROSS JOIN range(1, 17) t(type)
), stored AS (
    SELECT created_date, type, coalesce(CAST(value_int AS VARCHAR), CAST(value_bigint AS VARCHAR), value_nvarchar,
           strftime(value_date, '%Y-%m-%d %H:%M:%S.%f')) AS v,
           row_number() OVER (PARTITION BY created_date, type ORDER BY refresh_time DESC,
               coalesce(CAST(value_int AS VARCHAR), CAST(value_bigint AS VARCHAR), value_nvarchar,
                        strftime(value_date, '%Y-%m-%d %H:%M:%S.%f')) DESC NULLS LAST) AS rn
    FROM game_stat WHERE location = -1 AND app_store = -1
)
SELECT f.d AS created_date, CAST(f.type AS INTEGER) AS type, s.v AS stored_value, f.fresh_value,
       CASE WHEN s.created_date IS NULL THEN 'missing' ELSE 'changed' END AS status
FROM fresh f LEFT JOIN stored s ON s.created_date = f.d AND s.type = f.type AND s.rn = 1
WHERE s.created_date IS NULL OR s.v IS DISTINCT FROM f.fresh_value
