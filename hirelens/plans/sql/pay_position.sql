-- pay_position: every salaried job compared with every other one of its level.
ranges AS (
    SELECT job_id, experience_level,
        least(salary_min_usd_annual, salary_max_usd_annual) AS pay_low,
        greatest(salary_min_usd_annual, salary_max_usd_annual) AS pay_high
    FROM jobs WHERE salary_avg_usd_annual IS NOT NULL
),
result AS (
    SELECT a.job_id, a.experience_level, a.pay_low, a.pay_high,
        count(*) FILTER (WHERE b.pay_high < a.pay_low) AS lower,
        count(*) FILTER (WHERE b.pay_high >= a.pay_low AND b.pay_low <= a.pay_high AND b.job_id <> a.job_id) AS competing,
        count(*) FILTER (WHERE b.pay_low > a.pay_high) AS higher
    FROM ranges a JOIN ranges b ON a.experience_level IS NOT DISTINCT FROM b.experience_level
    GROUP BY ALL
)
SELECT * FROM result
