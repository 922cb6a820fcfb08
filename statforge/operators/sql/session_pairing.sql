-- Each distinct timed login with the account's earliest logout at or after it and before its next login.
WITH li AS (SELECT DISTINCT ON (log_idx) log_idx, account_idx, log_time FROM login_log WHERE log_time IS NOT NULL),
lo AS (SELECT DISTINCT ON (log_idx) log_idx, account_idx, log_time, play_time_sec FROM logout_log WHERE log_time IS NOT NULL),
nx AS (SELECT *, lead(log_time) OVER (PARTITION BY account_idx ORDER BY log_time, log_idx) AS next_time FROM li),
cand AS (
    SELECT nx.log_idx AS login_log_idx, lo.log_idx AS logout_log_idx, lo.log_time AS logout_time, lo.play_time_sec,
           row_number() OVER (PARTITION BY nx.log_idx ORDER BY lo.log_time, lo.log_idx) AS rn
    FROM nx JOIN lo ON lo.account_idx = nx.account_idx AND lo.log_time >= nx.log_time
        AND (nx.next_time IS NULL OR lo.log_time < nx.next_time)
)
SELECT nx.log_idx AS login_log_idx, nx.account_idx, nx.log_time AS login_time, c.logout_log_idx, c.logout_time,
       CAST((epoch_us(c.logout_time) - epoch_us(nx.log_time)) // 1000000 AS BIGINT) AS duration_sec, c.play_time_sec
FROM nx LEFT JOIN cand c ON c.login_log_idx = nx.log_idx AND c.rn = 1
