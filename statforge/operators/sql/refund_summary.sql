-- Refund rows and amount, free rows, price-less rows and gross revenue per day.
WITH span AS (SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM purchase_cash_log), days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT d AS created_date,
    (SELECT count(*) FROM purchase_cash_log p WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY AND real_price < 0) AS refund_rows,
    (SELECT CAST(coalesce(sum(-real_price), 0) AS BIGINT) FROM purchase_cash_log p WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY AND real_price < 0) AS refund_amount,
    (SELECT count(*) FROM purchase_cash_log p WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY AND real_price = 0) AS zero_rows,
    (SELECT count(*) FROM purchase_cash_log p WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY AND real_price IS NULL) AS null_price_rows,
    (SELECT CAST(coalesce(sum(real_price), 0) AS BIGINT) FROM purchase_cash_log p WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY AND real_price > 0) AS gross_revenue
FROM days
