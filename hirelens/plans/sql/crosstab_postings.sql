-- crosstab_postings: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT 'employment_type_by_level' AS crosstab, employment_type AS row_value, experience_level AS col_value, count(*) AS postings FROM jobs GROUP BY 2, 3
    UNION ALL SELECT 'level_by_setup', experience_level, work_setup, count(*) FROM jobs GROUP BY 2, 3
)
SELECT * FROM result
