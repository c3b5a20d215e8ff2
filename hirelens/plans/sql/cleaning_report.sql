-- cleaning_report: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT (SELECT count(*) FROM raw_postings) AS raw_rows,
           count(*) AS clean_rows,
           count(salary_min_usd_annual) AS with_salary,
           count(*) FILTER (WHERE country_count > 1) AS multi_country,
           CAST(coalesce(sum(country_count), 0) AS BIGINT) AS country_rows,
           CAST(coalesce(sum(skill_count), 0) AS BIGINT) AS skill_rows
    FROM clean_full
)
SELECT * FROM result
