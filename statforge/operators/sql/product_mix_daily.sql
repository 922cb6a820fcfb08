-- Purchase rows, revenue and distinct buyers per product and day.
SELECT CAST(log_time AS DATE) AS created_date, product_code, count(*) AS purchases,
       CAST(coalesce(sum(real_price), 0) AS BIGINT) AS revenue, count(DISTINCT account_idx) AS buyers
FROM purchase_cash_log WHERE log_time IS NOT NULL GROUP BY 1, 2
