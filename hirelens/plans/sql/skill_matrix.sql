-- skill_matrix: see the matching Spark job in hirelens.jobs.
pairs AS (
    SELECT sa.skill_name AS a, sb.skill_name AS b, count(*) AS n
    FROM job_skills x JOIN job_skills y ON x.job_id = y.job_id AND x.skill_id < y.skill_id
    JOIN skills sa ON x.skill_id = sa.skill_id JOIN skills sb ON y.skill_id = sb.skill_id GROUP BY 1, 2
),
result AS (
    SELECT a AS row_skill, b AS col_skill, n AS co_occurrences FROM pairs
    UNION ALL SELECT b, a, n FROM pairs
)
SELECT * FROM result
