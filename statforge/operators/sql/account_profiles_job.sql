-- Everything known of each account, looked up table by table.
WITH a AS (
    SELECT account_idx FROM signup_log UNION SELECT account_idx FROM login_log UNION SELECT account_idx FROM logout_log
    UNION SELECT account_idx FROM daily_unique_login UNION SELECT account_idx FROM purchase_cash_log
    UNION SELECT account_idx FROM withdrawal_log UNION SELECT account_idx FROM effective_signup_log
),
s AS (SELECT DISTINCT ON (account_idx) * FROM signup_log ORDER BY account_idx, log_time ASC NULLS LAST, log_idx),
c AS (SELECT account_idx, count(*) AS n FROM effective_signup_log GROUP BY 1),
d AS (SELECT account_idx, count(DISTINCT login_date) AS n FROM daily_unique_login GROUP BY 1),
i AS (SELECT account_idx, count(*) AS n, max(log_time) AS t FROM login_log GROUP BY 1),
o AS (SELECT account_idx, sum(play_time_sec) AS n FROM logout_log GROUP BY 1),
p AS (SELECT account_idx, count(*) AS n, sum(real_price) AS r, max(log_time) AS t FROM purchase_cash_log GROUP BY 1),
w AS (SELECT account_idx, max(log_time) AS t FROM withdrawal_log WHERE log_type = 1 GROUP BY 1)
SELECT a.account_idx, s.log_time AS signup_time, s.location, s.app_store, coalesce(c.n, 0) AS characters,
       coalesce(d.n, 0) AS active_days, coalesce(i.n, 0) AS logins, i.t AS last_login,
       CAST(coalesce(o.n, 0) AS BIGINT) AS play_time_sec, coalesce(p.n, 0) AS purchases,
       CAST(coalesce(p.r, 0) AS BIGINT) AS revenue, p.t AS last_purchase,
       w.t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM withdrawal_log x WHERE x.account_idx = a.account_idx
                                       AND x.log_type = 0 AND x.log_time >= w.t) AS closed
FROM a LEFT JOIN s USING (account_idx) LEFT JOIN c USING (account_idx) LEFT JOIN d USING (account_idx)
    LEFT JOIN i USING (account_idx) LEFT JOIN o USING (account_idx) LEFT JOIN p USING (account_idx) LEFT JOIN w USING (account_idx)
WHERE a.account_idx IS NOT NULL
