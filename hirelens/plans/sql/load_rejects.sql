-- load_rejects: see the matching Spark job in hirelens.jobs.
result AS (SELECT * FROM rejects)
SELECT * FROM result
