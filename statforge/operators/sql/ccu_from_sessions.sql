-- Sessions online at every login and midnight, counted one by one; the day's largest count and where it last began.
WITH li AS (SELECT DISTINCT ON (log_idx) log_idx, account_idx, log_time FROM login_log WHERE log_time IS NOT NULL),
lo AS (SELECT DISTINCT account_idx, log_time FROM logout_log WHERE log_time IS NOT NULL),
nx AS (SELECT *, lead(log_time) OVER (PARTITION BY account_idx ORDER BY log_time, log_idx) AS next_time FROM li),
se AS (
    SELECT nx.log_idx, nx.log_time AS a, min(lo.log_time) AS b
    FROM nx JOIN lo ON lo.account_idx = nx.account_idx AND lo.log_time >= nx.log_time
        AND (nx.next_time IS NULL OR lo.log_time < nx.next_time)
    GROUP BY ALL
),
span AS (SELECT min(CAST(t AS DATE)) AS f, max(CAST(t AS DATE)) AS l FROM (SELECT log_time AS t FROM login_log UNION ALL SELECT log_time FROM logout_log)),
days AS (SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
moments AS (SELECT DISTINCT a AS t FROM se UNION SELECT CAST(d AS TIMESTAMP) FROM days),
n AS (
    SELECT t, count(*) FILTER (a <= t AND b > t) AS online, count(*) FILTER (a < t AND b >= t) AS before
    FROM moments LEFT JOIN se ON a <= t AND b >= t GROUP BY t
),
peak AS (SELECT CAST(t AS DATE) AS d, max(online) AS peak FROM n GROUP BY 1),
began AS (
    SELECT d, peak, max(t) AS t FROM peak JOIN n ON CAST(n.t AS DATE) = d AND online = peak
    WHERE before <> online OR t = CAST(d AS TIMESTAMP) GROUP BY d, peak
),
used AS (
    SELECT d, sum(epoch_us(least(b, CAST(d + 1 AS TIMESTAMP))) - epoch_us(greatest(a, CAST(d AS TIMESTAMP)))) AS us
    FROM days JOIN se ON a < CAST(d + 1 AS TIMESTAMP) AND b > CAST(d AS TIMESTAMP) GROUP BY d
)
SELECT d AS created_date, CAST(coalesce(us, 0) // 86400000000 AS BIGINT) AS avg_online, peak AS peak_online, t AS peak_time
FROM began LEFT JOIN used USING (d)
