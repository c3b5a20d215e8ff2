-- multi_country_share: see the matching Spark job in hirelens.jobs.
per AS (SELECT job_id, count(*) AS n FROM job_locations GROUP BY 1),
result AS (
    SELECT (SELECT count(*) FROM jobs) AS jobs, (SELECT count(*) FROM per WHERE n >= 2) AS multi_country_jobs,
           (SELECT count(*) FROM per WHERE n >= 2) * 1.0 / nullif((SELECT count(*) FROM jobs), 0) AS share
)
SELECT * FROM result
