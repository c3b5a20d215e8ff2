-- monthly_salary_by_level: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT strftime(posting_date, '%Y-%m') AS posting_month, experience_level, count(*) AS n_salaried,
           avg(salary_avg_usd_annual) AS avg_salary, quantile_cont(salary_avg_usd_annual, 0.5) AS median_salary
    FROM jobs WHERE posting_date IS NOT NULL AND salary_avg_usd_annual IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM result
