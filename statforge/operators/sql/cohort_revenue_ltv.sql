-- Revenue and payers of each signup cohort within 1, 7 and 30 days of the cohort date.
WITH s AS (SELECT account_idx, min(log_time) AS t FROM signup_log
           WHERE log_time IS NOT NULL AND account_idx IS NOT NULL GROUP BY account_idx),
c AS (SELECT account_idx, CAST(t AS DATE) AS cohort_date FROM s),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM c GROUP BY 1),
h AS (SELECT * FROM (VALUES (1), (7), (30)) v(horizon_days)),
p AS (SELECT c.cohort_date, h.horizon_days, p.account_idx, p.real_price
      FROM c JOIN purchase_cash_log p ON p.account_idx = c.account_idx
      CROSS JOIN h
      WHERE p.log_time >= c.cohort_date AND p.log_time < c.cohort_date + h.horizon_days),
agg AS (SELECT cohort_date, horizon_days, sum(real_price) AS revenue, count(DISTINCT account_idx) AS payers FROM p GROUP BY 1, 2)
SELECT sizes.cohort_date, CAST(h.horizon_days AS INTEGER) AS horizon_days, cohort_size,
       CAST(coalesce(revenue, 0) AS BIGINT) AS revenue, coalesce(payers, 0) AS payers,
       CAST(coalesce(revenue, 0) AS DOUBLE) / cohort_size AS revenue_per_account
FROM sizes CROSS JOIN h LEFT JOIN agg ON agg.cohort_date = sizes.cohort_date AND agg.horizon_days = h.horizon_days
