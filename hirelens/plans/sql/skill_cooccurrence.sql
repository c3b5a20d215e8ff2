-- skill_cooccurrence: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT sa.skill_name AS skill_a, sb.skill_name AS skill_b, count(*) AS co_occurrences
    FROM job_skills a JOIN job_skills b ON a.job_id = b.job_id AND a.skill_id < b.skill_id
    JOIN skills sa ON a.skill_id = sa.skill_id JOIN skills sb ON b.skill_id = sb.skill_id
    GROUP BY 1, 2
)
SELECT * FROM result ORDER BY co_occurrences DESC, skill_a, skill_b
