-- Per month: accounts present, split by when they were present before, and the month's signups, payers and revenue.
WITH t AS (
    SELECT CAST(login_date AS TIMESTAMP) AS t FROM daily_unique_login
    UNION ALL SELECT log_time FROM signup_log UNION ALL SELECT log_time FROM purchase_cash_log
),
months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS DATE) AS m FROM t
),
p AS (SELECT DISTINCT account_idx AS a, CAST(date_trunc('month', login_date) AS DATE) AS m FROM daily_unique_login WHERE account_idx IS NOT NULL),
k AS (
    SELECT m, a, EXISTS (SELECT 1 FROM p q WHERE q.a = p.a AND q.m < p.m) AS seen,
           EXISTS (SELECT 1 FROM p q WHERE q.a = p.a AND q.m = p.m - INTERVAL 1 MONTH) AS stayed
    FROM p
)
SELECT m AS month,
    (SELECT count(*) FROM k WHERE k.m = months.m) AS active,
    (SELECT count(*) FROM k WHERE k.m = months.m AND NOT seen) AS new_accounts,
    (SELECT count(*) FROM k WHERE k.m = months.m AND stayed) AS retained,
    (SELECT count(*) FROM k WHERE k.m = months.m AND seen AND NOT stayed) AS returned,
    (SELECT count(*) FROM p WHERE p.m = months.m - INTERVAL 1 MONTH)
        - (SELECT count(*) FROM k WHERE k.m = months.m AND stayed) AS lost,
    (SELECT count(*) FROM signup_log s WHERE date_trunc('month', s.log_time) = months.m) AS signups,
    (SELECT count(DISTINCT account_idx) FROM purchase_cash_log s WHERE date_trunc('month', s.log_time) = months.m) AS payers,
    CAST(coalesce((SELECT sum(real_price) FROM purchase_cash_log s WHERE date_trunc('month', s.log_time) = months.m), 0) AS BIGINT) AS revenue
FROM months
