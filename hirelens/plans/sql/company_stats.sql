-- company_stats: see the matching Spark job in hirelens.jobs.
per AS (
    SELECT c.company_name AS company, count(*) AS postings, round_even(avg(j.salary_avg_usd_annual), 0) AS avg_salary,
           nullif(count(j.salary_avg_usd_annual), 0) AS n_salaried
    FROM jobs j JOIN companies c USING (company_id) GROUP BY 1
),
result AS (SELECT * FROM per ORDER BY postings DESC, company LIMIT 30)
SELECT * FROM result
