-- salary_bands: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT CAST(floor(salary_avg_usd_annual / 20000) * 20000 AS DOUBLE) AS band_start, count(*) AS postings
    FROM jobs WHERE salary_avg_usd_annual IS NOT NULL GROUP BY 1
)
SELECT * FROM result ORDER BY band_start
