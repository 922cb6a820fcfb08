-- Latest time at which each day's peak was sampled, found by joining back to the peak.
WITH span AS (
    SELECT min(CAST(ccu_time AS DATE)) AS f, max(CAST(ccu_time AS DATE)) AS l FROM ccu_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), peaks AS (
    SELECT CAST(ccu_time AS DATE) AS day, max(ccu_count) AS p FROM ccu_log GROUP BY 1
), peak_rows AS (
    SELECT peaks.day, max(c.ccu_time) AS t
    FROM ccu_log c JOIN peaks ON CAST(c.ccu_time AS DATE) = peaks.day AND c.ccu_count = peaks.p
    GROUP BY peaks.day
)
SELECT d AS created_date, coalesce(t, CAST(d AS TIMESTAMP)) AS value
FROM days LEFT JOIN peak_rows ON peak_rows.day = days.d
