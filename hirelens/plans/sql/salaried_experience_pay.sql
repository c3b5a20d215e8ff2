-- salaried_experience_pay: see the matching Spark job in hirelens.jobs.
levels(experience_level, level_order) AS (
    VALUES ('Entry Level', 1), ('Mid Level', 2), ('Senior Level', 3), ('Lead/Principal', 4), ('Not Specified', 5)
),
result AS (
    SELECT j.experience_level, CAST(l.level_order AS INTEGER) AS level_order,
           round_even(avg(salary_avg_usd_annual), 0) AS avg_salary, round_even(min(salary_avg_usd_annual), 0) AS min_salary,
           round_even(max(salary_avg_usd_annual), 0) AS max_salary, count(*) AS n_salaried
    FROM jobs j JOIN levels l USING (experience_level) WHERE salary_avg_usd_annual IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM result ORDER BY level_order
