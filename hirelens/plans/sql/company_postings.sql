-- company_postings: see the matching Spark job in hirelens.jobs.
sk AS (
    SELECT js.job_id, list(s.skill_name ORDER BY s.skill_id) AS skills FROM job_skills js JOIN skills s USING (skill_id) GROUP BY 1
),
result AS (
    SELECT j.job_id, j.job_title, round_even(j.salary_avg_usd_annual, 2) AS salary_avg_usd_annual, l.country_name AS primary_country,
           coalesce(sk.skills, []) AS skills, j.posting_date, j.job_url
    FROM jobs j JOIN companies c USING (company_id) LEFT JOIN locations l ON j.primary_location_id = l.location_id
    LEFT JOIN sk USING (job_id)
    WHERE c.company_name = 'Quorvex Staffing Group'
)
SELECT * FROM result
