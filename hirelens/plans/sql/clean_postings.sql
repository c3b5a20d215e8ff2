-- clean_postings: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT job_url, job_title_clean, company_clean, company_url, city, country, primary_country, country_count,
           salary_currency, salary_period, salary_min_usd_annual, salary_max_usd_annual, salary_avg_usd_annual,
           employment_type, work_setup, experience_level, required_skills, skill_count, job_description,
           posting_date, valid_through, scraped_at
    FROM clean_full
)
SELECT * FROM result
