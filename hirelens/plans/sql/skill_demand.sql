-- skill_demand: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT s.skill_name, count(*) AS postings,
           round(count(*) * 100.0 / (SELECT count(*) FROM jobs), 1) AS pct_of_postings
    FROM job_skills js JOIN skills s USING (skill_id) GROUP BY s.skill_name
)
SELECT * FROM result ORDER BY postings DESC, skill_name
