-- jobs_enriched: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT j.job_id, j.job_title, c.company_name, l.country_name AS primary_country, j.city, j.employment_type,
           j.work_setup, j.experience_level, j.salary_min_usd_annual, j.salary_max_usd_annual, j.salary_avg_usd_annual,
           j.salary_currency, j.posting_date, j.valid_through, strftime(j.posting_date, '%Y-%m') AS posting_month, j.job_url
    FROM jobs j LEFT JOIN companies c USING (company_id) LEFT JOIN locations l ON j.primary_location_id = l.location_id
)
SELECT * FROM result
