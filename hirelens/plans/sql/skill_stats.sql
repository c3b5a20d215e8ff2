-- skill_stats: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT s.skill_name AS skill, count(*) AS postings,
           round_even(count(*) * 100.0 / (SELECT count(*) FROM jobs), 1) AS pct,
           round_even(avg(j.salary_avg_usd_annual), 0) AS avg_salary,
           nullif(count(j.salary_avg_usd_annual), 0) AS n_salaried
    FROM job_skills js JOIN jobs j USING (job_id) JOIN skills s USING (skill_id) GROUP BY 1
)
SELECT * FROM result ORDER BY postings DESC, skill
