-- calendar_dimension: see the matching Spark job in hirelens.jobs.
bounds AS (SELECT min(posting_date) AS lo, max(posting_date) AS hi FROM jobs),
days AS (
    SELECT CAST(d AS DATE) AS date FROM bounds,
           generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP), CAST(last_day(hi) AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
    WHERE lo IS NOT NULL
),
result AS (
    SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date, CAST(year(date) AS INTEGER) AS year,
           'Q' || CAST(quarter(date) AS VARCHAR) AS quarter, CAST(month(date) AS INTEGER) AS month_num,
           strftime(date, '%B') AS month_name, strftime(date, '%Y-%m') AS year_month,
           CAST(weekofyear(date) AS INTEGER) AS week, strftime(date, '%A') AS day_of_week
    FROM days
)
SELECT * FROM result
