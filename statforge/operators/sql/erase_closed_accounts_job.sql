-- Rows of accounts whose latest closure is 30 days old at 06:00 on the latest presence date and was never cancelled.
WITH run AS (SELECT CAST(max(login_date) AS TIMESTAMP) + INTERVAL 6 HOUR AS t FROM daily_unique_login),
closed AS (SELECT account_idx, max(log_time) AS c FROM withdrawal_log, run WHERE log_type = 1 AND log_time <= t GROUP BY 1),
gone AS (
    SELECT account_idx FROM closed, run WHERE c + INTERVAL 30 DAY <= t AND account_idx IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM withdrawal_log w
        WHERE w.account_idx = closed.account_idx AND w.log_type = 0 AND w.log_time BETWEEN closed.c AND run.t)
),
touched AS (
    SELECT 'signup_log' AS table_name, account_idx FROM signup_log
    UNION ALL SELECT 'login_log' AS table_name, account_idx FROM login_log
    UNION ALL SELECT 'logout_log' AS table_name, account_idx FROM logout_log
    UNION ALL SELECT 'daily_unique_login' AS table_name, account_idx FROM daily_unique_login
    UNION ALL SELECT 'purchase_cash_log' AS table_name, account_idx FROM purchase_cash_log
    UNION ALL SELECT 'withdrawal_log' AS table_name, account_idx FROM withdrawal_log
    UNION ALL SELECT 'effective_signup_log' AS table_name, account_idx FROM effective_signup_log
)
SELECT table_name, count(*) AS row_count, count(g.account_idx) AS erased_rows, count(DISTINCT g.account_idx) AS erased_accounts
FROM touched LEFT JOIN gone g USING (account_idx) GROUP BY 1
