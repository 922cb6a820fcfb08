-- Share of each signup cohort present 1, 3, 7, 14 and 30 days after the cohort date.
WITH s AS (SELECT account_idx, min(log_time) AS t FROM signup_log
           WHERE log_time IS NOT NULL AND account_idx IS NOT NULL GROUP BY account_idx),
c AS (SELECT account_idx, CAST(t AS DATE) AS cohort_date FROM s),
o AS (SELECT * FROM (VALUES (1), (3), (7), (14), (30)) v(day_offset))
SELECT c.cohort_date, CAST(o.day_offset AS INTEGER) AS day_offset, count(*) AS cohort_size,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM daily_unique_login u
            WHERE u.account_idx = c.account_idx AND u.login_date = c.cohort_date + o.day_offset)) AS retained,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM daily_unique_login u
            WHERE u.account_idx = c.account_idx AND u.login_date = c.cohort_date + o.day_offset)) / count(*) AS retention
FROM c CROSS JOIN o GROUP BY 1, 2
