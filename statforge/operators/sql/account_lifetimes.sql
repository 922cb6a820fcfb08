-- Product-limit estimate per signup month: at risk, stopped and surviving share after every number of days.
WITH span AS (SELECT min(login_date) AS f, max(login_date) - 14 AS e FROM daily_unique_login),
s AS (SELECT account_idx, CAST(min(log_time) AS DATE) AS born FROM signup_log GROUP BY 1),
a AS (
    SELECT born, e, greatest(born, (SELECT max(login_date) FROM daily_unique_login d WHERE d.account_idx = s.account_idx)) AS seen
    FROM s, span WHERE born BETWEEN f AND e
), l AS (
    SELECT CAST(date_trunc('month', born) AS DATE) AS m, seen <= e AS gone, CAST(least(seen, e) - born AS INTEGER) AS life FROM a
), d AS (SELECT m, unnest(generate_series(0, max(life))) AS day FROM l GROUP BY m),
c AS (
    SELECT d.m, d.day, (SELECT count(*) FROM l WHERE l.m = d.m AND life >= d.day) AS at_risk,
           (SELECT count(*) FROM l WHERE l.m = d.m AND life = d.day AND gone) AS stopped
    FROM d
)
SELECT m AS cohort_month, CAST(day AS INTEGER) AS day, at_risk, stopped,
       product(1.0 - stopped / at_risk) OVER (PARTITION BY m ORDER BY day) AS surviving
FROM c
