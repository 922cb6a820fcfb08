-- Rows of the 06:00 rerun of the latest stored day (its daily report) against the stored table:
-- incoming rows whose key is not stored.
WITH span AS (
    SELECT min(f) AS f, max(l) AS l FROM (
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM signup_log
        UNION ALL
        SELECT min(CAST(login_date AS DATE)) AS f, max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
        UNION ALL
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM purchase_cash_log
        UNION ALL
        SELECT min(CAST(ccu_time AS DATE)) AS f, max(CAST(ccu_time AS DATE)) AS l FROM ccu_log
        UNION ALL
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM withdrawal_log
        UNION ALL
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM logout_log
        UNION ALL
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM login_log
        UNION ALL
        SELECT min(CAST(create_time AS DATE)) AS f, max(CAST(create_time AS DATE)) AS l FROM effective_signup_log)
), days AS (
    SELECT max(created_date) AS d FROM game_stat
), counts AS (
    SELECT d,
        (SELECT count(*) FROM signup_log s WHERE s.log_time < d + INTERVAL 1 DAY) AS total_users,
        (SELECT count(*) FROM signup_log s WHERE s.log_time >= d AND s.log_time < d + INTERVAL 1 DAY) AS daily_signups,
        (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM daily_unique_login u WHERE u.login_date = d)) AS daily_active_users,
        (SELECT count(*) FROM (SELECT DISTINCT account_idx FROM purchase_cash_log p
            WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY)) AS daily_paying_users,
        (SELECT CAST(coalesce(sum(real_price), 0) AS BIGINT) FROM purchase_cash_log p
            WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY) AS daily_revenue,
        (SELECT CAST(CASE WHEN count(ccu_count) > 0 THEN CAST(sum(ccu_count) AS BIGINT) // count(ccu_count) ELSE 0 END AS BIGINT)
            FROM ccu_log c WHERE c.ccu_time >= d AND c.ccu_time < d + INTERVAL 1 DAY) AS avg_ccu,
        (SELECT CAST(coalesce(max(ccu_count), 0) AS BIGINT) FROM ccu_log c
            WHERE c.ccu_time >= d AND c.ccu_time < d + INTERVAL 1 DAY) AS peak_ccu,
        coalesce((SELECT max(c.ccu_time) FROM ccu_log c
            WHERE c.ccu_time >= d AND c.ccu_time < d + INTERVAL 1 DAY
              AND c.ccu_count = (SELECT max(c2.ccu_count) FROM ccu_log c2
                                 WHERE c2.ccu_time >= d AND c2.ccu_time < d + INTERVAL 1 DAY)),
                 CAST(d AS TIMESTAMP)) AS peak_ccu_time,
        (SELECT count(*) FROM withdrawal_log w WHERE w.log_type = 1
            AND w.log_time >= d AND w.log_time < d + INTERVAL 1 DAY + INTERVAL 6 HOUR) AS daily_withdrawals,
        (SELECT count(*) FROM withdrawal_log w WHERE w.log_type = 0
            AND w.log_time >= d AND w.log_time < d + INTERVAL 1 DAY + INTERVAL 6 HOUR) AS daily_withdrawal_cancels,
        (SELECT count(*) FROM (SELECT DISTINCT device_key FROM signup_log s
            WHERE s.log_time >= d AND s.log_time < d + INTERVAL 1 DAY)) AS daily_signup_devices,
        (SELECT CAST(coalesce(sum(CAST(play_time_sec AS BIGINT)), 0) AS BIGINT) FROM logout_log o
            WHERE o.log_time >= d AND o.log_time < d + INTERVAL 1 DAY) AS daily_play_time,
        (SELECT count(*) FROM effective_signup_log e
            WHERE e.create_time >= d AND e.create_time < d + INTERVAL 1 DAY) AS daily_effective_signups,
        (SELECT count(*) FROM login_log g WHERE g.log_time >= d AND g.log_time < d + INTERVAL 1 DAY) AS daily_sessions
    FROM days
), wide AS (
    SELECT *,
        CASE WHEN daily_active_users > 0
             THEN (200 * daily_sessions + daily_active_users) // (2 * daily_active_users) END AS h13,
        CASE WHEN daily_sessions > 0
             THEN (200 * daily_play_time + 60 * daily_sessions) // (120 * daily_sessions) END AS h14
    FROM counts
), report AS (
SELECT d AS created_date, 1 AS type, CAST(total_users AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 2 AS type, CAST(daily_signups AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 3 AS type, CAST(daily_active_users AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 4 AS type, CAST(daily_paying_users AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 5 AS type, CAST(NULL AS BIGINT) AS value_int, CAST(daily_revenue AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 6 AS type, CAST(avg_ccu AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 7 AS type, CAST(peak_ccu AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 8 AS type, CAST(NULL AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(peak_ccu_time AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 9 AS type, CAST(daily_withdrawals AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 10 AS type, CAST(daily_withdrawal_cancels AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 11 AS type, CAST(daily_signup_devices AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 12 AS type, CAST(NULL AS BIGINT) AS value_int, CAST(daily_play_time AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 13 AS type, CAST(NULL AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(CASE WHEN daily_sessions > 0 THEN CASE WHEN h13 <= 9999999 THEN CAST(h13 // 100 AS VARCHAR) || '.' || lpad(CAST(h13 % 100 AS VARCHAR), 2, '0') END ELSE '0' END AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 14 AS type, CAST(NULL AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(CASE WHEN daily_play_time > 0 THEN CASE WHEN h14 <= 9999999 THEN CAST(h14 // 100 AS VARCHAR) || '.' || lpad(CAST(h14 % 100 AS VARCHAR), 2, '0') END ELSE '0' END AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 15 AS type, CAST(daily_effective_signups AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
UNION ALL
SELECT d AS created_date, 16 AS type, CAST(daily_sessions AS BIGINT) AS value_int, CAST(NULL AS BIGINT) AS value_bigint, CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date, -1 AS location, -1 AS app_store FROM wide
), run AS (
    SELECT CAST(d + INTERVAL 1 DAY + INTERVAL 6 HOUR AS TIMESTAMP) AS now FROM days
)
SELECT * FROM report r WHERE NOT EXISTS (SELECT 1 FROM game_stat g WHERE g.created_date = r.created_date AND g.type = r.type AND g.location = r.location AND g.app_store = r.app_store)
