-- distributions: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT 'experience_level' AS dimension, experience_level AS value, count(*) AS postings FROM jobs WHERE experience_level IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'work_setup', work_setup, count(*) FROM jobs WHERE work_setup IS NOT NULL GROUP BY 2
    UNION ALL SELECT 'employment_type', employment_type, count(*) FROM jobs WHERE employment_type IS NOT NULL GROUP BY 2
)
SELECT * FROM result
