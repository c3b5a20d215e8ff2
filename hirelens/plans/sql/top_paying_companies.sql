-- top_paying_companies: see the matching Spark job in hirelens.jobs.
per AS (
    SELECT c.company_name AS company, round_even(avg(j.salary_avg_usd_annual), 0) AS avg_salary, count(*) AS n_salaried
    FROM jobs j JOIN companies c USING (company_id) WHERE j.salary_avg_usd_annual IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
),
result AS (SELECT *, CAST(row_number() OVER (ORDER BY avg_salary DESC, company) AS INTEGER) AS rank FROM per)
SELECT * FROM result WHERE rank <= 15
