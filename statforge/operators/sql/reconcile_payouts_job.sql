-- Logged and paid amount per order reference, compared without case and surrounding white space.
WITH p AS (
    SELECT upper(regexp_replace(store_order_id, '^\s+|\s+$', '', 'g')) AS o, sum(coalesce(real_price, 0)) AS n
    FROM (SELECT DISTINCT log_idx, store_order_id, real_price FROM purchase_cash_log) GROUP BY 1
), s AS (
    SELECT upper(regexp_replace(store_order_id, '^\s+|\s+$', '', 'g')) AS o, sum(coalesce(amount, 0)) AS n
    FROM (SELECT DISTINCT line_idx, store_order_id, amount FROM store_payout_log) GROUP BY 1
)
SELECT coalesce(p.o, s.o) AS order_id, CAST(coalesce(p.n, 0) AS BIGINT) AS logged_amount,
       CAST(coalesce(s.n, 0) AS BIGINT) AS paid_amount,
       CASE WHEN coalesce(p.n, 0) = coalesce(s.n, 0) THEN 'matched' WHEN s.o IS NULL THEN 'not_paid'
            WHEN p.o IS NULL THEN 'not_logged' ELSE 'amount_differs' END AS status
FROM p FULL JOIN s ON p.o = s.o WHERE coalesce(p.o, s.o) <> ''
