-- country_demand: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT l.country_name, count(*) AS postings FROM job_locations jl JOIN locations l USING (location_id) GROUP BY 1
)
SELECT * FROM result ORDER BY postings DESC, country_name
