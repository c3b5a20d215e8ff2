-- facet_values: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT DISTINCT 'experience_level' AS facet, experience_level AS value FROM jobs WHERE experience_level IS NOT NULL AND experience_level <> ''
    UNION SELECT DISTINCT 'work_setup', work_setup FROM jobs WHERE work_setup IS NOT NULL AND work_setup <> ''
)
SELECT * FROM result
