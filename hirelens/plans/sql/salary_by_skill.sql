-- salary_by_skill: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT s.skill_name, round(avg(j.salary_avg_usd_annual), 0) AS avg_salary_usd,
           round(min(j.salary_avg_usd_annual), 0) AS min_salary_usd, round(max(j.salary_avg_usd_annual), 0) AS max_salary_usd,
           count(*) AS n_salaried_postings
    FROM job_skills js JOIN jobs j USING (job_id) JOIN skills s USING (skill_id)
    WHERE j.salary_avg_usd_annual IS NOT NULL GROUP BY 1 HAVING count(*) >= 3
)
SELECT * FROM result ORDER BY avg_salary_usd DESC, skill_name
