-- Days and statistics that divide by zero, overflow DECIMAL(7,2) or exceed 32 bits,
-- over every logged day with withdrawals counted up to 06:00 next day.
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
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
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
)
SELECT d AS created_date, 13 AS type, 'zero_denominator' AS problem FROM wide WHERE daily_sessions > 0 AND daily_active_users = 0
UNION ALL
SELECT d, 14, 'zero_denominator' FROM wide WHERE daily_play_time > 0 AND daily_sessions = 0
UNION ALL
SELECT d, 13, 'ratio_overflow' FROM wide WHERE daily_sessions > 0 AND h13 > 9999999
UNION ALL
SELECT d, 14, 'ratio_overflow' FROM wide WHERE daily_play_time > 0 AND h14 > 9999999
UNION ALL
SELECT d, 1, 'int32_overflow' FROM wide WHERE total_users > 2147483647
UNION ALL
SELECT d, 2, 'int32_overflow' FROM wide WHERE daily_signups > 2147483647
UNION ALL
SELECT d, 3, 'int32_overflow' FROM wide WHERE daily_active_users > 2147483647
UNION ALL
SELECT d, 4, 'int32_overflow' FROM wide WHERE daily_paying_users > 2147483647
UNION ALL
SELECT d, 6, 'int32_overflow' FROM wide WHERE avg_ccu > 2147483647
UNION ALL
SELECT d, 7, 'int32_overflow' FROM wide WHERE peak_ccu > 2147483647
UNION ALL
SELECT d, 9, 'int32_overflow' FROM wide WHERE daily_withdrawals > 2147483647
UNION ALL
SELECT d, 10, 'int32_overflow' FROM wide WHERE daily_withdrawal_cancels > 2147483647
UNION ALL
SELECT d, 11, 'int32_overflow' FROM wide WHERE daily_signup_devices > 2147483647
UNION ALL
SELECT d, 12, 'int32_overflow' FROM wide WHERE daily_play_time > 2147483647
UNION ALL
SELECT d, 15, 'int32_overflow' FROM wide WHERE daily_effective_signups > 2147483647
UNION ALL
SELECT d, 16, 'int32_overflow' FROM wide WHERE daily_sessions > 2147483647
