-- country_profile: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT l.country_name, count(*) AS postings, avg(j.salary_avg_usd_annual) AS avg_salary, count(j.salary_avg_usd_annual) AS n_salaried
    FROM job_locations jl JOIN jobs j USING (job_id) JOIN locations l USING (location_id) GROUP BY 1
)
SELECT * FROM result
