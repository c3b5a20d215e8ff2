-- salary_outliers: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT job_id, salary_avg_usd_annual, CASE WHEN salary_avg_usd_annual < 15000 THEN 'low' ELSE 'high' END AS side,
           salary_period, salary_currency
    FROM jobs WHERE salary_avg_usd_annual < 15000 OR salary_avg_usd_annual > 300000
)
SELECT * FROM result
