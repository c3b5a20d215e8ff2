-- salary_describe: see the matching Spark job in hirelens.jobs.
s AS (SELECT salary_avg_usd_annual AS v FROM jobs WHERE salary_avg_usd_annual IS NOT NULL),
result AS (
    SELECT count(*) AS n,
           round_even(count(*) * 100.0 / (SELECT nullif(count(*), 0) FROM jobs), 1) AS coverage_pct,
           round_even(avg(v), 0) AS mean, round_even(stddev_samp(v), 0) AS std, round_even(min(v), 0) AS min,
           round_even(quantile_cont(v, 0.25), 0) AS q25, round_even(quantile_cont(v, 0.5), 0) AS median,
           round_even(quantile_cont(v, 0.75), 0) AS q75, round_even(max(v), 0) AS max
    FROM s
)
SELECT * FROM result
