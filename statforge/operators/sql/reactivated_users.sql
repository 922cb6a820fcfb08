-- Accounts present on a day after at least a week away, and the pool of such absent accounts.
WITH span AS (SELECT min(login_date) AS f, max(login_date) AS l FROM daily_unique_login),
days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
p AS (SELECT DISTINCT account_idx, login_date FROM daily_unique_login WHERE account_idx IS NOT NULL),
pool AS (
    SELECT days.d, p.account_idx FROM days JOIN p ON p.login_date < days.d - 7
    GROUP BY days.d, p.account_idx
    HAVING NOT EXISTS (SELECT 1 FROM p q WHERE q.account_idx = p.account_idx AND q.login_date BETWEEN days.d - 7 AND days.d - 1)
)
SELECT days.d AS created_date,
    (SELECT count(*) FROM pool JOIN p ON p.account_idx = pool.account_idx AND p.login_date = pool.d WHERE pool.d = days.d) AS reactivated,
    (SELECT count(*) FROM pool WHERE pool.d = days.d) AS returning_pool
FROM days
