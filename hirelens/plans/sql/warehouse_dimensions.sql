-- warehouse_dimensions: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT 'company' AS dimension, company_id AS id, company_name AS name, company_url AS url FROM companies
    UNION ALL SELECT 'skill', skill_id, skill_name, NULL FROM skills
    UNION ALL SELECT 'location', location_id, country_name, NULL FROM locations
)
SELECT * FROM result
