-- monthly_by_experience: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT strftime(posting_date, '%Y-%m') AS posting_month, experience_level, count(*) AS postings
    FROM jobs WHERE posting_date IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM result
