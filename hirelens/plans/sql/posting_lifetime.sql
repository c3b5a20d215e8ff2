-- posting_lifetime: see the matching Spark job in hirelens.jobs.
d AS (
    SELECT experience_level, CAST(datediff('day', posting_date, valid_through) AS DOUBLE) AS days
    FROM jobs WHERE posting_date IS NOT NULL AND valid_through IS NOT NULL
),
result AS (
    SELECT experience_level, count(*) AS n, avg(days) AS avg_days, quantile_cont(days, 0.5) AS median_days,
           min(days) AS min_days, max(days) AS max_days
    FROM d GROUP BY 1
)
SELECT * FROM result
