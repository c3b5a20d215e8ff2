-- top_paying_skills: see the matching Spark job in hirelens.jobs.
st AS (
    SELECT s.skill_name AS skill, round_even(avg(j.salary_avg_usd_annual), 0) AS avg_salary,
           nullif(count(j.salary_avg_usd_annual), 0) AS n_salaried
    FROM job_skills js JOIN jobs j USING (job_id) JOIN skills s USING (skill_id) GROUP BY 1
),
result AS (
    SELECT *, CAST(row_number() OVER (ORDER BY avg_salary DESC, skill) AS INTEGER) AS rank FROM st WHERE n_salaried >= 3
)
SELECT * FROM result
