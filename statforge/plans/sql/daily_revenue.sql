-- Sum of purchase prices per day, refunds included, 0 without priced rows.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM purchase_cash_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date,
       CAST((SELECT coalesce(sum(real_price), 0) FROM purchase_cash_log p
             WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY) AS BIGINT) AS value
FROM days
