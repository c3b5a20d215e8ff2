-- jobs_with_skills: see the matching Spark job in hirelens.jobs.
sk AS (
    SELECT js.job_id, list(s.skill_name ORDER BY s.skill_id) AS skills FROM job_skills js JOIN skills s USING (skill_id) GROUP BY 1
),
result AS (
    SELECT j.job_id, j.job_title, c.company_name, l.country_name AS primary_country, j.employment_type, j.work_setup,
           j.experience_level, round_even(j.salary_min_usd_annual, 2) AS salary_min_usd_annual,
           round_even(j.salary_max_usd_annual, 2) AS salary_max_usd_annual, round_even(j.salary_avg_usd_annual, 2) AS salary_avg_usd_annual,
           j.posting_date, j.job_url, coalesce(sk.skills, []) AS skills
    FROM jobs j LEFT JOIN companies c USING (company_id) LEFT JOIN locations l ON j.primary_location_id = l.location_id
    LEFT JOIN sk USING (job_id)
)
SELECT * FROM result
