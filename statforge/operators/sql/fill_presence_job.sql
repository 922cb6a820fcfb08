-- The stored presence rows and one for each account and day that only the login log has.
SELECT login_date, account_idx FROM daily_unique_login
UNION ALL
SELECT * FROM (
    SELECT DISTINCT CAST(log_time AS DATE) AS login_date, account_idx FROM login_log
    WHERE log_time IS NOT NULL AND account_idx IS NOT NULL
) l WHERE NOT EXISTS (SELECT 1 FROM daily_unique_login u WHERE u.login_date = l.login_date AND u.account_idx = l.account_idx)
