-- Every purchase row with its price, 0 for a NULL price.
SELECT log_idx, CAST(coalesce(real_price, 0) AS BIGINT) AS value FROM purchase_cash_log
