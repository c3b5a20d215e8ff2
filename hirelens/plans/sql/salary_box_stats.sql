-- salary_box_stats: see the matching Spark job in hirelens.jobs.
s AS (SELECT experience_level, salary_avg_usd_annual AS v FROM jobs WHERE salary_avg_usd_annual IS NOT NULL),
q AS (
    SELECT experience_level, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM s GROUP BY 1
),
result AS (
    SELECT q.experience_level, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
           min(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_low,
           max(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS whisker_high,
           count(*) FILTER (WHERE NOT (v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))) AS n_outliers
    FROM q JOIN s ON q.experience_level IS NOT DISTINCT FROM s.experience_level
    GROUP BY q.experience_level, q.n, q.q1, q.median, q.q3
)
SELECT * FROM result
