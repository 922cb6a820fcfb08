-- Revenue per account and price group: the first offer's price if bought, and purchases of the 30 days after it.
WITH f AS (
    SELECT DISTINCT ON (account_idx) * FROM offer_log ORDER BY account_idx, offer_time, offer_idx
), p AS (SELECT DISTINCT log_idx, account_idx, log_time, real_price FROM purchase_cash_log),
t AS (
    SELECT price_group, bought_time, CASE WHEN bought_time IS NOT NULL THEN price ELSE 0 END AS paid,
           coalesce((SELECT sum(real_price) FROM p WHERE p.account_idx = f.account_idx
                     AND log_time >= offer_time AND log_time < offer_time + INTERVAL 30 DAY), 0) AS later
    FROM f WHERE price_group IS NOT NULL
)
SELECT price_group, count(*) AS accounts, count(bought_time) AS buyers, CAST(sum(paid) AS BIGINT) AS offer_revenue,
       CAST(sum(later) AS BIGINT) AS later_revenue, avg(paid + later) AS revenue_per_account,
       stddev_pop(paid + later) / sqrt(count(*)) AS std_error
FROM t GROUP BY 1
