-- salary_by_experience: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT experience_level, round(avg(salary_avg_usd_annual), 0) AS avg_salary_usd,
           count(salary_avg_usd_annual) AS n_salaried_postings, count(*) AS n_total_postings
    FROM jobs GROUP BY 1
)
SELECT * FROM result ORDER BY avg_salary_usd DESC NULLS LAST, experience_level
