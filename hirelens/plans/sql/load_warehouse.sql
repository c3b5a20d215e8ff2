-- load_warehouse: see the matching Spark job in hirelens.jobs.
result AS (SELECT * FROM jobs)
SELECT * FROM result
