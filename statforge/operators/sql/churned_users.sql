-- Accounts whose last presence is each day, for days at least 14 days before the last presence date.
WITH p AS (SELECT DISTINCT account_idx, login_date FROM daily_unique_login WHERE account_idx IS NOT NULL),
m AS (SELECT max(login_date) AS m FROM daily_unique_login),
span AS (SELECT min(login_date) AS f, max(login_date) AS l FROM daily_unique_login),
days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
last_seen AS (SELECT account_idx, max(login_date) AS d FROM p GROUP BY 1)
SELECT days.d AS created_date,
       (SELECT count(*) FROM last_seen WHERE last_seen.d = days.d) AS churned,
       (SELECT count(*) FROM p WHERE p.login_date = days.d) AS active,
       CASE WHEN (SELECT count(*) FROM p WHERE p.login_date = days.d) > 0 THEN
            (SELECT count(*) FROM last_seen WHERE last_seen.d = days.d) / (SELECT count(*) FROM p WHERE p.login_date = days.d) END AS churn_rate
FROM days, m WHERE days.d + 14 <= m.m
