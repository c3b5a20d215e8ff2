-- employer_concentration: see the matching Spark job in hirelens.jobs.
per AS (SELECT c.company_name, count(*) AS n FROM jobs j JOIN companies c USING (company_id) GROUP BY 1),
topk AS (SELECT n FROM per ORDER BY n DESC, company_name LIMIT 10),
result AS (
    SELECT (SELECT count(*) FROM jobs) AS jobs, (SELECT count(*) FROM per) AS companies,
           (SELECT sum(n) FROM per) * 1.0 / nullif((SELECT count(*) FROM per), 0) AS postings_per_company,
           CAST(coalesce((SELECT sum(n) FROM topk), 0) AS BIGINT) AS topk_postings,
           coalesce((SELECT sum(n) FROM topk), 0) * 1.0 / nullif((SELECT count(*) FROM jobs), 0) AS topk_share
)
SELECT * FROM result
