-- Each distinct timed purchase with the session that was open when it was made.
WITH li AS (SELECT DISTINCT ON (log_idx) log_idx, account_idx, log_time FROM login_log WHERE log_time IS NOT NULL),
lo AS (SELECT DISTINCT account_idx, log_time FROM logout_log WHERE log_time IS NOT NULL),
pu AS (SELECT DISTINCT ON (log_idx) log_idx, account_idx, log_time, real_price FROM purchase_cash_log WHERE log_time IS NOT NULL),
nx AS (SELECT *, lead(log_time) OVER (PARTITION BY account_idx ORDER BY log_time, log_idx) AS next_time FROM li),
se AS (
    SELECT *, (SELECT min(lo.log_time) FROM lo WHERE lo.account_idx = nx.account_idx AND lo.log_time >= nx.log_time
               AND (nx.next_time IS NULL OR lo.log_time < nx.next_time)) AS out_time
    FROM nx
),
b AS (
    SELECT pu.*, se.log_idx AS login_idx, se.log_time AS login_time, se.out_time
    FROM pu LEFT JOIN se ON se.account_idx = pu.account_idx AND se.log_time <= pu.log_time
        AND (se.next_time IS NULL OR se.next_time > pu.log_time)
)
SELECT log_idx AS purchase_log_idx, account_idx, log_time AS purchase_time, real_price,
       CASE WHEN out_time IS NULL OR out_time >= log_time THEN login_idx END AS login_log_idx,
       CASE WHEN out_time IS NULL OR out_time >= log_time
            THEN CAST((epoch_us(log_time) - epoch_us(login_time)) // 1000000 AS BIGINT) END AS seconds_into_session
FROM b
