-- Revenue share of the top ceil(payers / 100) paying accounts.
WITH a AS (SELECT account_idx, sum(real_price) AS revenue FROM purchase_cash_log WHERE log_time IS NOT NULL GROUP BY account_idx),
p AS (SELECT * FROM a WHERE revenue > 0),
n AS (SELECT count(*) AS payers, CAST(ceil(count(*) / 100.0) AS BIGINT) AS whales, sum(revenue) AS total FROM p),
r AS (SELECT revenue, row_number() OVER (ORDER BY revenue DESC, account_idx ASC) AS rk FROM p)
SELECT payers, whales, CAST((SELECT sum(revenue) FROM r WHERE rk <= whales) AS BIGINT) AS whale_revenue,
       CAST(total AS BIGINT) AS total_revenue,
       CAST((SELECT sum(revenue) FROM r WHERE rk <= whales) AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM n
