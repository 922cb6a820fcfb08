-- Stored totals as one row per day, one column per statistic; per type the latest refresh wins,
-- ties by the larger value.
WITH totals AS (
    SELECT *, CASE WHEN type = 8 THEN NULL WHEN type IN (5, 12) THEN value_bigint
                   WHEN type IN (13, 14) THEN NULL ELSE value_int END AS num
    FROM game_stat WHERE location = -1 AND app_store = -1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY created_date, type
        ORDER BY refresh_time DESC, num DESC NULLS LAST, value_nvarchar DESC NULLS LAST, value_date DESC NULLS LAST) AS rn
    FROM totals
), best AS (SELECT * FROM ranked WHERE rn = 1)
SELECT created_date,
    max(CASE WHEN type = 1 THEN value_int END) AS total_users,
    max(CASE WHEN type = 2 THEN value_int END) AS daily_signups,
    max(CASE WHEN type = 3 THEN value_int END) AS daily_active_users,
    max(CASE WHEN type = 4 THEN value_int END) AS daily_paying_users,
    max(CASE WHEN type = 5 THEN value_bigint END) AS daily_revenue,
    max(CASE WHEN type = 6 THEN value_int END) AS avg_ccu,
    max(CASE WHEN type = 7 THEN value_int END) AS peak_ccu,
    max(CASE WHEN type = 8 THEN value_date END) AS peak_ccu_time,
    max(CASE WHEN type = 9 THEN value_int END) AS daily_withdrawals,
    max(CASE WHEN type = 10 THEN value_int END) AS daily_withdrawal_cancels,
    max(CASE WHEN type = 11 THEN value_int END) AS daily_signup_devices,
    max(CASE WHEN type = 12 THEN value_bigint END) AS daily_play_time,
    max(CASE WHEN type = 13 THEN value_nvarchar END) AS sessions_per_user,
    max(CASE WHEN type = 14 THEN value_nvarchar END) AS avg_session_minutes,
    max(CASE WHEN type = 15 THEN value_int END) AS daily_effective_signups,
    max(CASE WHEN type = 16 THEN value_int END) AS daily_sessions
FROM best GROUP BY created_date
