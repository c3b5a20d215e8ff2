-- open_postings: a plain count of the postings whose dates enclose each day.
listed AS (
    SELECT job_id, country_name FROM job_locations JOIN locations USING (location_id)
    UNION ALL
    SELECT job_id, NULL FROM jobs
),
days AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', min(posting_date)), last_day(max(posting_date)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM jobs
),
result AS (
    SELECT day, country_name,
        count(*) FILTER (WHERE valid_through >= day) AS open_postings,
        count(*) FILTER (WHERE valid_through IS NULL) AS no_end_postings
    FROM days JOIN jobs ON posting_date <= day JOIN listed USING (job_id)
    GROUP BY ALL
)
SELECT * FROM result WHERE open_postings > 0 OR no_end_postings > 0
