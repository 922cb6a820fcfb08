-- Accounts, payers and revenue by the last client version of each account.
WITH v AS (
    SELECT DISTINCT ON (account_idx) account_idx, client_version FROM login_log
    WHERE log_time IS NOT NULL AND client_version IS NOT NULL ORDER BY account_idx, log_time DESC, log_idx DESC
)
SELECT client_version, count(*) AS accounts,
       count(*) FILTER (EXISTS (SELECT 1 FROM purchase_cash_log p WHERE p.account_idx = v.account_idx AND p.log_time IS NOT NULL)) AS payers,
       CAST(coalesce(sum((SELECT sum(real_price) FROM purchase_cash_log p WHERE p.account_idx = v.account_idx AND p.log_time IS NOT NULL)), 0) AS BIGINT) AS revenue
FROM v GROUP BY client_version
