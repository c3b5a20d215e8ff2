-- cumulative_postings: see the matching Spark job in hirelens.jobs.
bounds AS (SELECT min(posting_date) AS lo, max(posting_date) AS hi FROM jobs),
days AS (
    SELECT CAST(d AS DATE) AS date FROM bounds,
           generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(last_day(hi) AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
),
months AS (SELECT DISTINCT strftime(date, '%Y-%m') AS year_month FROM days),
mc AS (
    SELECT m.year_month, coalesce(c.n, 0) AS postings
    FROM months m LEFT JOIN (SELECT strftime(posting_date, '%Y-%m') AS ym, count(*) AS n FROM jobs WHERE posting_date IS NOT NULL GROUP BY 1) c
    ON m.year_month = c.ym
),
result AS (
    SELECT year_month, CAST(postings AS BIGINT) AS postings,
           CAST(sum(postings) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
    FROM mc
)
SELECT * FROM result ORDER BY year_month
