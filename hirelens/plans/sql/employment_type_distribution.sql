-- employment_type_distribution: see the matching Spark job in hirelens.jobs.
result AS (SELECT employment_type, count(*) AS postings FROM jobs GROUP BY 1)
SELECT * FROM result ORDER BY postings DESC, employment_type NULLS FIRST
