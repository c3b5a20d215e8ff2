-- skill_demand_vs_pay: see the matching Spark job in hirelens.jobs.
st AS (
    SELECT s.skill_name AS skill, count(*) AS postings, round_even(avg(j.salary_avg_usd_annual), 0) AS avg_salary
    FROM job_skills js JOIN jobs j USING (job_id) JOIN skills s USING (skill_id) GROUP BY 1
),
result AS (SELECT * FROM st WHERE avg_salary IS NOT NULL)
SELECT * FROM result
