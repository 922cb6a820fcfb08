-- The 100 accounts with most revenue over all timed purchase rows, ties by smaller account.
WITH a AS (SELECT account_idx, CAST(coalesce(sum(real_price), 0) AS BIGINT) AS revenue, count(*) AS purchases
           FROM purchase_cash_log WHERE log_time IS NOT NULL GROUP BY account_idx),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, account_idx ASC) AS INTEGER) AS spend_rank FROM a)
SELECT spend_rank, account_idx, revenue, purchases FROM r WHERE spend_rank <= 100
