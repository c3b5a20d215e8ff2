-- currency_rates_in_use: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT c.salary_currency AS currency, r.units_per_usd, count(*) AS postings
    FROM clean_full c LEFT JOIN rates r ON c.salary_currency = r.currency
    WHERE c.salary_currency IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM result
