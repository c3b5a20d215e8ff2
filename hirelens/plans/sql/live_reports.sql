-- live_reports: a full recount of every report over all jobs.
skilled AS (SELECT job_id, skill_id, skill_name FROM job_skills JOIN skills USING (skill_id)),
mentions AS (
    SELECT job_id, 'skill_demand' AS report, skill_name AS item, NULL AS item_b FROM skilled
    UNION ALL SELECT a.job_id, 'skill_cooccurrence', a.skill_name, b.skill_name FROM skilled a JOIN skilled b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
    UNION ALL SELECT job_id, 'top_companies', company_name, NULL FROM jobs JOIN companies USING (company_id)
    UNION ALL SELECT job_id, 'country_demand', country_name, NULL FROM job_locations JOIN locations USING (location_id)
    UNION ALL SELECT job_id, 'experience_distribution', experience_level, NULL FROM jobs
    UNION ALL SELECT job_id, 'work_setup_distribution', work_setup, NULL FROM jobs
    UNION ALL SELECT job_id, 'employment_type_distribution', employment_type, NULL FROM jobs
    UNION ALL SELECT job_id, 'monthly_trend', strftime(posting_date, '%Y-%m'), NULL FROM jobs WHERE posting_date IS NOT NULL
),
result AS (
    SELECT report, item, item_b, count(*) AS postings, count(salary_avg_usd_annual) AS n_salaried, avg(salary_avg_usd_annual) AS avg_salary
    FROM mentions JOIN jobs USING (job_id) GROUP BY ALL
)
SELECT * FROM result
