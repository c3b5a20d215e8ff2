-- salary_histogram: see the matching Spark job in hirelens.jobs.
vals AS (SELECT CAST(round_even(salary_avg_usd_annual, 0) AS DOUBLE) AS v FROM jobs WHERE salary_avg_usd_annual IS NOT NULL),
b AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN max(v) - min(v) = 0 THEN 1.0 ELSE (max(v) - min(v)) / 20 END AS w FROM vals),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
counts AS (SELECT CAST(least(floor((v - lo) / w), 19) AS INTEGER) AS bin, count(*) AS n FROM vals, b GROUP BY 1),
result AS (
    SELECT bins.bin, b.lo + bins.bin * b.w AS lower,
           '$' || CAST(CAST(round((b.lo + bins.bin * b.w) / 1000.0, 0) AS BIGINT) AS VARCHAR) || 'K' AS label,
           coalesce(counts.n, 0) AS n
    FROM bins CROSS JOIN b LEFT JOIN counts USING (bin) WHERE b.lo IS NOT NULL
)
SELECT * FROM result ORDER BY bin
