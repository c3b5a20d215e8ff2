-- top_countries: see the matching Spark job in hirelens.jobs.
cd AS (
    SELECT l.country_name, count(*) AS postings FROM job_locations jl JOIN locations l USING (location_id) GROUP BY 1
),
result AS (
    SELECT country_name, postings, CAST(row_number() OVER (ORDER BY postings DESC, country_name) AS INTEGER) AS rank FROM cd
)
SELECT * FROM result WHERE rank <= 20
