-- top_skill_pairs: see the matching Spark job in hirelens.jobs.
pairs AS (
    SELECT least(sa.skill_name, sb.skill_name) AS skill_a, greatest(sa.skill_name, sb.skill_name) AS skill_b, count(*) AS co_occurrences
    FROM job_skills x JOIN job_skills y ON x.job_id = y.job_id AND x.skill_id < y.skill_id
    JOIN skills sa ON x.skill_id = sa.skill_id JOIN skills sb ON y.skill_id = sb.skill_id GROUP BY 1, 2
),
result AS (
    SELECT *, CAST(row_number() OVER (ORDER BY co_occurrences DESC, skill_a, skill_b) AS INTEGER) AS rank FROM pairs
)
SELECT * FROM result WHERE rank <= 20
