-- Days whose statistic (types 1-7, 9-12, 15, 16) is more than 3 population standard deviations
-- from the mean of the 28 days before it; the baseline of early days reaches before the data.
WITH span AS (
    SELECT min(f) AS f, max(l) AS l FROM (
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM signup_log
        UNION ALL SELECT min(login_date), max(login_date) FROM daily_unique_login
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM purchase_cash_log
        UNION ALL SELECT min(CAST(ccu_time AS DATE)), max(CAST(ccu_time AS DATE)) FROM ccu_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM withdrawal_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM logout_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM login_log
        UNION ALL SELECT min(CAST(create_time AS DATE)), max(CAST(create_time AS DATE)) FROM effective_signup_log)
), days AS (SELECT CAST(unnest(generate_series(f - 28, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
sg AS (SELECT CAST(log_time AS DATE) AS d, count(*) AS n, count(DISTINCT device_key) + max(CASE WHEN device_key IS NULL THEN 1 ELSE 0 END) AS dev FROM signup_log WHERE log_time IS NOT NULL GROUP BY 1),
pr AS (SELECT login_date AS d, count(DISTINCT account_idx) + max(CASE WHEN account_idx IS NULL THEN 1 ELSE 0 END) AS dau FROM daily_unique_login GROUP BY 1),
pu AS (SELECT CAST(log_time AS DATE) AS d, count(DISTINCT account_idx) + max(CASE WHEN account_idx IS NULL THEN 1 ELSE 0 END) AS payers, sum(real_price) AS rev FROM purchase_cash_log WHERE log_time IS NOT NULL GROUP BY 1),
cc AS (SELECT CAST(ccu_time AS DATE) AS d, CASE WHEN count(ccu_count) > 0 THEN CAST(sum(ccu_count) AS BIGINT) // count(ccu_count) END AS avg_c, max(ccu_count) AS peak FROM ccu_log GROUP BY 1),
wd AS (SELECT CAST(log_time AS DATE) AS d, count(*) FILTER (WHERE log_type = 1) AS w1, count(*) FILTER (WHERE log_type = 0) AS w0 FROM withdrawal_log WHERE log_time IS NOT NULL GROUP BY 1),
lo AS (SELECT CAST(log_time AS DATE) AS d, sum(play_time_sec) AS play FROM logout_log WHERE log_time IS NOT NULL GROUP BY 1),
li AS (SELECT CAST(log_time AS DATE) AS d, count(*) AS logins FROM login_log WHERE log_time IS NOT NULL GROUP BY 1),
ch AS (SELECT CAST(create_time AS DATE) AS d, count(*) AS chars FROM effective_signup_log WHERE create_time IS NOT NULL GROUP BY 1),
wide AS (
    SELECT days.d,
        (SELECT count(*) FROM signup_log s WHERE s.log_time < days.d + INTERVAL 1 DAY) AS t1,
        coalesce(sg.n, 0) AS t2, coalesce(pr.dau, 0) AS t3, coalesce(pu.payers, 0) AS t4, coalesce(pu.rev, 0) AS t5,
        coalesce(cc.avg_c, 0) AS t6, coalesce(cc.peak, 0) AS t7, coalesce(wd.w1, 0) AS t9, coalesce(wd.w0, 0) AS t10,
        coalesce(sg.dev, 0) AS t11, coalesce(lo.play, 0) AS t12, coalesce(ch.chars, 0) AS t15, coalesce(li.logins, 0) AS t16
    FROM days LEFT JOIN sg ON sg.d = days.d LEFT JOIN pr ON pr.d = days.d LEFT JOIN pu ON pu.d = days.d
    LEFT JOIN cc ON cc.d = days.d LEFT JOIN wd ON wd.d = days.d LEFT JOIN lo ON lo.d = days.d
    LEFT JOIN li ON li.d = days.d LEFT JOIN ch ON ch.d = days.d
), long AS (
    SELECT d, type, CAST(v AS BIGINT) AS value FROM wide
    UNPIVOT (v FOR type IN (t1 AS '1', t2 AS '2', t3 AS '3', t4 AS '4', t5 AS '5', t6 AS '6', t7 AS '7',
                            t9 AS '9', t10 AS '10', t11 AS '11', t12 AS '12', t15 AS '15', t16 AS '16'))
), scored AS (
    SELECT a.d, CAST(a.type AS INTEGER) AS type, a.value, avg(b.value) AS baseline_mean, stddev_pop(b.value) AS baseline_std
    FROM long a JOIN long b ON b.type = a.type AND b.d BETWEEN a.d - 28 AND a.d - 1
    WHERE a.d >= (SELECT f FROM span)
    GROUP BY 1, 2, 3
)
SELECT d AS created_date, type, value, baseline_mean, baseline_std, (value - baseline_mean) / baseline_std AS z
FROM scored WHERE baseline_std > 0 AND abs((value - baseline_mean) / baseline_std) > 3
