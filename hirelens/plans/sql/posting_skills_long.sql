-- posting_skills_long: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT job_url, CAST(generate_subscripts(required_skills, 1) AS INTEGER) AS ordinal, unnest(required_skills) AS skill
    FROM clean_full WHERE required_skills IS NOT NULL
)
SELECT * FROM result
