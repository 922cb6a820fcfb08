-- First paid purchase at or after signup per account, and calendar days from signup.
WITH s AS (SELECT account_idx, min(log_time) AS signup_time FROM signup_log
           WHERE log_time IS NOT NULL AND account_idx IS NOT NULL GROUP BY account_idx),
f AS (SELECT s.account_idx, s.signup_time, min(p.log_time) AS first_purchase_time
      FROM s JOIN purchase_cash_log p ON p.account_idx = s.account_idx
      WHERE p.real_price > 0 AND p.log_time >= s.signup_time GROUP BY 1, 2)
SELECT account_idx, signup_time, first_purchase_time,
       CAST(date_diff('day', CAST(signup_time AS DATE), CAST(first_purchase_time AS DATE)) AS INTEGER) AS days_to_first_purchase
FROM f
