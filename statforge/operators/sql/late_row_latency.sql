-- Delivery delay (recv_time - log_time) of each event log's rows per day of log_time, in fixed buckets,
-- with the largest delay and the whole days a rerun must reach back.
WITH rows AS (
    SELECT 'signup_log' AS table_name, log_time, recv_time FROM signup_log
    UNION ALL SELECT 'login_log', log_time, recv_time FROM login_log
    UNION ALL SELECT 'logout_log', log_time, recv_time FROM logout_log
    UNION ALL SELECT 'purchase_cash_log', log_time, recv_time FROM purchase_cash_log
    UNION ALL SELECT 'withdrawal_log', log_time, recv_time FROM withdrawal_log
), delays AS (
    SELECT table_name, CAST(log_time AS DATE) AS log_date,
           (epoch_us(recv_time) - epoch_us(log_time)) / 1000000.0 AS d
    FROM rows WHERE log_time IS NOT NULL
), agg AS (
    SELECT table_name, log_date, count(*) AS rows,
           count(*) FILTER (WHERE d IS NULL) AS no_delay,
           count(*) FILTER (WHERE d < 0) AS future,
           count(*) FILTER (WHERE d >= 0 AND d < 60) AS under_1m,
           count(*) FILTER (WHERE d >= 60 AND d < 3600) AS under_1h,
           count(*) FILTER (WHERE d >= 3600 AND d < 21600) AS under_6h,
           count(*) FILTER (WHERE d >= 21600 AND d < 86400) AS under_1d,
           count(*) FILTER (WHERE d >= 86400 AND d < 604800) AS under_7d,
           count(*) FILTER (WHERE d >= 604800) AS from_7d,
           max(d) AS max_delay_sec
    FROM delays GROUP BY 1, 2
)
SELECT *, CAST(greatest(ceil(max_delay_sec / 86400), 0) AS BIGINT) AS rerun_days FROM agg
