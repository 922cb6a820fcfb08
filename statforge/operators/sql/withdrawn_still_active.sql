-- Accounts whose latest closure has no later cancellation and which logged in after closing.
WITH cl AS (SELECT account_idx, max(log_time) AS closed_at FROM withdrawal_log
            WHERE log_type = 1 AND log_time IS NOT NULL GROUP BY 1),
st AS (SELECT * FROM cl WHERE NOT EXISTS (SELECT 1 FROM withdrawal_log w
       WHERE w.account_idx = cl.account_idx AND w.log_type = 0 AND w.log_time >= cl.closed_at))
SELECT st.account_idx, st.closed_at, min(g.log_time) AS first_login_after, count(*) AS logins_after
FROM st JOIN login_log g ON g.account_idx = st.account_idx AND g.log_time > st.closed_at
GROUP BY 1, 2
