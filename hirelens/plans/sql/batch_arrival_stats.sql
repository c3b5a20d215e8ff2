-- batch_arrival_stats: see the matching Spark job in hirelens.jobs.
fb AS (SELECT job_url, min(batch) AS first_batch FROM raw_postings GROUP BY 1),
ub AS (SELECT DISTINCT batch, job_url FROM raw_postings),
urls AS (
    SELECT ub.batch, count(*) FILTER (WHERE fb.first_batch = ub.batch) AS new_urls,
           count(*) FILTER (WHERE fb.first_batch < ub.batch) AS repeat_urls
    FROM ub JOIN fb USING (job_url) GROUP BY 1
),
per AS (
    SELECT batch, count(DISTINCT position) AS records, count(*) - count(DISTINCT position) AS duplicate_rows,
           min(CASE WHEN regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}') THEN TRY_CAST(scraped_at AS TIMESTAMPTZ) END) AS first_scraped_at,
           max(CASE WHEN regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}') THEN TRY_CAST(scraped_at AS TIMESTAMPTZ) END) AS last_scraped_at
    FROM raw_postings GROUP BY 1
),
result AS (
    SELECT per.batch, records, duplicate_rows, new_urls, repeat_urls, first_scraped_at, last_scraped_at FROM per JOIN urls USING (batch)
)
SELECT * FROM result
