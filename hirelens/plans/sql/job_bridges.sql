-- job_bridges: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT 'skill' AS bridge, job_id, skill_id AS ref_id FROM job_skills
    UNION ALL SELECT 'location', job_id, location_id FROM job_locations
)
SELECT * FROM result
