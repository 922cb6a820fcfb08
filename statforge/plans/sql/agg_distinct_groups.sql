-- Number of distinct accounts present on the measured day; a NULL account is one more group.
WITH span AS (
    SELECT max(CAST(login_date AS DATE)) AS l FROM daily_unique_login
), run AS (
    SELECT CAST(l - INTERVAL 1 DAY AS TIMESTAMP) AS s, CAST(l AS TIMESTAMP) AS e,
           CAST(l AS TIMESTAMP) + INTERVAL 6 HOUR AS now
    FROM span
)
SELECT count(*) AS value FROM (
    SELECT account_idx FROM daily_unique_login, run
    WHERE login_date = CAST(run.s AS DATE)
    GROUP BY account_idx
)
