-- Rows, repeated ids, late and future-dated rows per event log and day of log_time.
WITH r AS (
    SELECT 'signup_log' AS table_name, log_idx, log_time, recv_time FROM signup_log
    UNION ALL SELECT 'login_log', log_idx, log_time, recv_time FROM login_log
    UNION ALL SELECT 'logout_log', log_idx, log_time, recv_time FROM logout_log
    UNION ALL SELECT 'purchase_cash_log', log_idx, log_time, recv_time FROM purchase_cash_log
    UNION ALL SELECT 'withdrawal_log', log_idx, log_time, recv_time FROM withdrawal_log
)
SELECT table_name, CAST(log_time AS DATE) AS day, count(*) AS row_count,
       count(*) - count(DISTINCT log_idx) AS repeated_rows,
       count(*) FILTER (WHERE CAST(recv_time AS DATE) > CAST(log_time AS DATE)) AS late_rows,
       count(*) FILTER (WHERE log_time > recv_time) AS future_rows
FROM r GROUP BY 1, 2
