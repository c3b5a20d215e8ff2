-- experience_counts_ordered: see the matching Spark job in hirelens.jobs.
levels(experience_level, level_order) AS (
    VALUES ('Entry Level', 1), ('Mid Level', 2), ('Senior Level', 3), ('Lead/Principal', 4), ('Not Specified', 5)
),
counts AS (SELECT experience_level, count(*) AS postings FROM jobs GROUP BY 1),
result AS (
    SELECT l.experience_level, CAST(l.level_order AS INTEGER) AS level_order, c.postings
    FROM levels l LEFT JOIN counts c USING (experience_level)
)
SELECT * FROM result ORDER BY level_order
