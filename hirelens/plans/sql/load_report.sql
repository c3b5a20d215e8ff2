-- load_report: see the matching Spark job in hirelens.jobs.
ub AS (SELECT DISTINCT batch, job_url FROM raw_postings),
loaded AS (SELECT job_url, batch AS first_batch FROM loadable),
jp AS (
    SELECT ub.batch, count(*) FILTER (WHERE l.first_batch = ub.batch) AS new_jobs,
           count(*) FILTER (WHERE l.first_batch < ub.batch) AS updated_jobs
    FROM ub LEFT JOIN loaded l USING (job_url) GROUP BY 1
),
dims AS (
    SELECT batch, 'c' AS d FROM company_first WHERE k = 1
    UNION ALL SELECT batch, 's' FROM skill_first WHERE k = 1
    UNION ALL SELECT batch, 'l' FROM loc_first WHERE k = 1
),
dc AS (
    SELECT batch, count(*) FILTER (WHERE d = 'c') AS new_companies, count(*) FILTER (WHERE d = 's') AS new_skills,
           count(*) FILTER (WHERE d = 'l') AS new_locations
    FROM dims GROUP BY 1
),
result AS (
    SELECT jp.batch, jp.new_jobs, jp.updated_jobs, coalesce(dc.new_companies, 0) AS new_companies,
           coalesce(dc.new_skills, 0) AS new_skills, coalesce(dc.new_locations, 0) AS new_locations
    FROM jp LEFT JOIN dc USING (batch)
)
SELECT * FROM result
