-- Devices (non-empty keys) on which at least three distinct accounts signed up.
SELECT device_key, count(DISTINCT account_idx) AS accounts, min(log_time) AS first_signup, max(log_time) AS last_signup
FROM signup_log WHERE device_key IS NOT NULL AND device_key <> '' GROUP BY 1 HAVING count(DISTINCT account_idx) >= 3
