-- Sessions (login paired with the next logout) per length band and login day.
WITH li AS (SELECT DISTINCT ON (log_idx) log_idx, account_idx, log_time FROM login_log WHERE log_time IS NOT NULL),
lo AS (SELECT DISTINCT ON (log_idx) log_idx, account_idx, log_time FROM logout_log WHERE log_time IS NOT NULL),
nx AS (SELECT *, lead(log_time) OVER (PARTITION BY account_idx ORDER BY log_time, log_idx) AS next_time FROM li),
cand AS (
    SELECT nx.log_idx AS login_log_idx, lo.log_time AS logout_time,
           row_number() OVER (PARTITION BY nx.log_idx ORDER BY lo.log_time, lo.log_idx) AS rn
    FROM nx JOIN lo ON lo.account_idx = nx.account_idx AND lo.log_time >= nx.log_time
        AND (nx.next_time IS NULL OR lo.log_time < nx.next_time)
), s AS (
    SELECT CAST(nx.log_time AS DATE) AS d, c.logout_time IS NULL AS open,
           (epoch_us(c.logout_time) - epoch_us(nx.log_time)) // 1000000 AS dur
    FROM nx LEFT JOIN cand c ON c.login_log_idx = nx.log_idx AND c.rn = 1
)
SELECT d AS created_date,
    CASE WHEN open THEN 'open' WHEN dur < 60 THEN '0-1m' WHEN dur < 300 THEN '1-5m' WHEN dur < 900 THEN '5-15m'
         WHEN dur < 1800 THEN '15-30m' WHEN dur < 3600 THEN '30-60m' WHEN dur < 7200 THEN '1-2h' ELSE '2h+' END AS band,
    count(*) AS sessions
FROM s GROUP BY 1, 2
