-- experience_salary_corr: see the matching Spark job in hirelens.jobs.
levels(experience_level, level_order) AS (
    VALUES ('Entry Level', 1), ('Mid Level', 2), ('Senior Level', 3), ('Lead/Principal', 4), ('Not Specified', 5)
),
d AS (
    SELECT CAST(l.level_order AS DOUBLE) AS x, j.salary_avg_usd_annual AS y
    FROM jobs j JOIN levels l USING (experience_level) WHERE l.level_order <= 4 AND j.salary_avg_usd_annual IS NOT NULL
),
result AS (
    SELECT count(*) AS n,
           CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
    FROM d
)
SELECT * FROM result
