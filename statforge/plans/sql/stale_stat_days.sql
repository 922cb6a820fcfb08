-- Stored days whose earliest total-row refresh precedes rows of that day received later.
WITH r AS (
    SELECT created_date, min(refresh_time) AS r FROM game_stat
    WHERE location = -1 AND app_store = -1 GROUP BY created_date
), rows AS (
    SELECT log_time, recv_time FROM signup_log
    UNION ALL SELECT log_time, recv_time FROM login_log
    UNION ALL SELECT log_time, recv_time FROM logout_log
    UNION ALL SELECT log_time, recv_time FROM purchase_cash_log
    UNION ALL SELECT log_time, recv_time FROM withdrawal_log
)
SELECT r.created_date, count(*) AS late_rows
FROM r JOIN rows ON CAST(rows.log_time AS DATE) = r.created_date AND rows.recv_time > r.r
GROUP BY r.created_date
