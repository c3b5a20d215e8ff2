-- top_job_titles: see the matching Spark job in hirelens.jobs.
per AS (SELECT job_title, count(*) AS postings FROM jobs GROUP BY 1),
result AS (SELECT *, CAST(row_number() OVER (ORDER BY postings DESC, job_title) AS INTEGER) AS rank FROM per)
SELECT * FROM result WHERE rank <= 15
