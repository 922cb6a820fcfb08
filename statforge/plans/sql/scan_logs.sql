-- Rows and rows without a time in each of the eight logs.
SELECT 'signup_log' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE log_time IS NULL) AS null_time_rows FROM signup_log
UNION ALL SELECT 'daily_unique_login', count(*), count(*) FILTER (WHERE login_date IS NULL) FROM daily_unique_login
UNION ALL SELECT 'purchase_cash_log', count(*), count(*) FILTER (WHERE log_time IS NULL) FROM purchase_cash_log
UNION ALL SELECT 'ccu_log', count(*), count(*) FILTER (WHERE ccu_time IS NULL) FROM ccu_log
UNION ALL SELECT 'withdrawal_log', count(*), count(*) FILTER (WHERE log_time IS NULL) FROM withdrawal_log
UNION ALL SELECT 'logout_log', count(*), count(*) FILTER (WHERE log_time IS NULL) FROM logout_log
UNION ALL SELECT 'login_log', count(*), count(*) FILTER (WHERE log_time IS NULL) FROM login_log
UNION ALL SELECT 'effective_signup_log', count(*), count(*) FILTER (WHERE create_time IS NULL) FROM effective_signup_log
