-- Play seconds per login row per day in minutes as two-decimal text, '0' without play time,
-- NULL when play time has no login or the ratio overflows DECIMAL(7,2).
WITH span AS (
    SELECT min(f) AS f, max(l) AS l FROM (
        SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM login_log
        UNION ALL SELECT min(CAST(log_time AS DATE)), max(CAST(log_time AS DATE)) FROM logout_log)
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), counts AS (
    SELECT d,
           (SELECT count(*) FROM login_log g WHERE g.log_time >= d AND g.log_time < d + INTERVAL 1 DAY) AS logins,
           (SELECT coalesce(sum(CAST(play_time_sec AS BIGINT)), 0) FROM logout_log o
            WHERE o.log_time >= d AND o.log_time < d + INTERVAL 1 DAY) AS secs
    FROM days
), hundredths AS (
    SELECT d, logins, secs, CASE WHEN logins > 0 THEN (200 * secs + 60 * logins) // (120 * logins) END AS h FROM counts
)
SELECT d AS created_date,
       CASE WHEN secs > 0 THEN
            CASE WHEN h <= 9999999 THEN CAST(h // 100 AS VARCHAR) || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') END
            ELSE '0' END AS value
FROM hundredths
