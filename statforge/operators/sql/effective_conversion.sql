-- Cohort accounts with a character, and with their first character within 24 hours of signup.
WITH s AS (SELECT account_idx, min(log_time) AS t FROM signup_log
           WHERE log_time IS NOT NULL AND account_idx IS NOT NULL GROUP BY account_idx),
e AS (SELECT account_idx, min(create_time) AS fc FROM effective_signup_log GROUP BY account_idx)
SELECT CAST(s.t AS DATE) AS cohort_date, count(*) AS cohort_size,
       count(e.fc) AS with_character,
       count(*) FILTER (WHERE e.fc < s.t + INTERVAL 24 HOUR) AS within_day,
       count(e.fc) / count(*) AS conversion
FROM s LEFT JOIN e ON e.account_idx = s.account_idx GROUP BY 1
