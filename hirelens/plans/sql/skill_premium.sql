-- skill_premium: see the matching Spark job in hirelens.jobs.
sal AS (SELECT job_id, salary_avg_usd_annual AS v FROM jobs WHERE salary_avg_usd_annual IS NOT NULL),
result AS (
    SELECT s.skill_name AS skill, avg(v) AS avg_salary, count(*) AS n_salaried, avg(v) / (SELECT avg(v) FROM sal) - 1 AS premium
    FROM job_skills js JOIN sal USING (job_id) JOIN skills s USING (skill_id) GROUP BY 1 HAVING count(*) >= 3
)
SELECT * FROM result
