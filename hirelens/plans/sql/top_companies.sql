-- top_companies: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT c.company_name, count(*) AS postings FROM jobs j JOIN companies c USING (company_id) GROUP BY 1
)
SELECT * FROM result ORDER BY postings DESC, company_name
