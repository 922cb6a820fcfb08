-- Revenue of every day from the first to the last purchase date, as stored statistic rows of type 5.
WITH span AS (
    SELECT min(CAST(log_time AS DATE)) AS f, max(CAST(log_time AS DATE)) AS l FROM purchase_cash_log
), days AS (
    SELECT CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT d AS created_date, 5 AS type, CAST(NULL AS BIGINT) AS value_int,
       (SELECT CAST(coalesce(sum(real_price), 0) AS BIGINT) FROM purchase_cash_log p
         WHERE p.log_time >= d AND p.log_time < d + INTERVAL 1 DAY) AS value_bigint,
       CAST(NULL AS VARCHAR) AS value_nvarchar, CAST(NULL AS TIMESTAMP) AS value_date,
       -1 AS location, -1 AS app_store
FROM days
