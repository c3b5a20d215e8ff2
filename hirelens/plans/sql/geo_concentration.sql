-- geo_concentration: see the matching Spark job in hirelens.jobs.
per AS (SELECT l.country_name, count(*) AS postings FROM job_locations jl JOIN locations l USING (location_id) GROUP BY 1),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY postings DESC, country_name) AS INTEGER) AS rank FROM per),
result AS (
    SELECT country_name, postings, postings * 1.0 / (SELECT count(*) FROM jobs) AS share_of_postings,
           postings * 1.0 / (SELECT count(*) FROM job_locations) AS share_of_mentions, rank,
           (SELECT sum(postings) FROM ranked WHERE rank <= 5) * 1.0 / (SELECT count(*) FROM job_locations) AS topk_share_of_mentions,
           (SELECT count(*) FROM per WHERE postings = 1) AS seen_once
    FROM ranked
)
SELECT * FROM result
