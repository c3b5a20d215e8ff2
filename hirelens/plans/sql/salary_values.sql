-- salary_values: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT job_id, CAST(round_even(salary_avg_usd_annual, 0) AS BIGINT) AS salary_usd FROM jobs WHERE salary_avg_usd_annual IS NOT NULL
)
SELECT * FROM result
