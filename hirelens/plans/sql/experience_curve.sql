-- experience_curve: see the matching Spark job in hirelens.jobs.
levels(experience_level, level_order) AS (
    VALUES ('Entry Level', 1), ('Mid Level', 2), ('Senior Level', 3), ('Lead/Principal', 4), ('Not Specified', 5)
),
per AS (
    SELECT experience_level, count(*) AS postings, avg(salary_avg_usd_annual) AS avg_salary,
           quantile_cont(salary_avg_usd_annual, 0.5) AS median_salary
    FROM jobs GROUP BY 1
),
result AS (
    SELECT p.experience_level, CAST(l.level_order AS INTEGER) AS level_order, p.postings,
           p.postings * 1.0 / (SELECT count(*) FROM jobs) AS share_of_postings, p.avg_salary, p.median_salary,
           p.avg_salary - p.median_salary AS gap,
           p.avg_salary / (SELECT avg_salary FROM per WHERE experience_level = 'Entry Level') - 1 AS uplift_vs_entry
    FROM per p JOIN levels l USING (experience_level)
)
SELECT * FROM result ORDER BY level_order
