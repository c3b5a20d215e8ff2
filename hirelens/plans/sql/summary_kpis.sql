-- summary_kpis: see the matching Spark job in hirelens.jobs.
sc AS (SELECT s.skill_name AS v, count(*) AS n FROM job_skills JOIN skills s USING (skill_id) GROUP BY 1),
cc AS (SELECT c.company_name AS v, count(*) AS n FROM jobs JOIN companies c USING (company_id) GROUP BY 1),
lc AS (SELECT l.country_name AS v, count(*) AS n FROM job_locations JOIN locations l USING (location_id) GROUP BY 1),
result AS (
    SELECT count(*) AS total_jobs, count(DISTINCT company_id) AS total_companies,
           (SELECT count(DISTINCT location_id) FROM job_locations) AS total_countries,
           (SELECT count(DISTINCT skill_id) FROM job_skills) AS total_skills_tracked,
           round_even(avg(salary_avg_usd_annual), 0) AS avg_salary_usd,
           round_even(quantile_cont(salary_avg_usd_annual, 0.5), 0) AS median_salary_usd,
           round_even(count(salary_avg_usd_annual) * 100.0 / nullif(count(*), 0), 1) AS salary_coverage_pct,
           round_even(count(*) FILTER (WHERE work_setup = 'Remote') * 100.0 / nullif(count(*), 0), 1) AS remote_pct,
           count(*) FILTER (WHERE work_setup = 'Hybrid') AS hybrid_count,
           min(posting_date) AS date_range_start, max(posting_date) AS date_range_end,
           (SELECT v FROM sc ORDER BY n DESC, v LIMIT 1) AS top_skill,
           (SELECT v FROM cc ORDER BY n DESC, v LIMIT 1) AS top_company,
           (SELECT v FROM lc ORDER BY n DESC, v LIMIT 1) AS top_country
    FROM jobs
)
SELECT * FROM result
