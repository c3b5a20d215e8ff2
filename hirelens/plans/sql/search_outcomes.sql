-- search_outcomes: each request looks through all scrape times and all jobs before it.
scrapes AS (
    SELECT batch, CASE WHEN regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}') THEN TRY_CAST(scraped_at AS TIMESTAMPTZ) END AS scraped
    FROM raw_postings
),
last_scrape AS (
    SELECT request_id, max(row(scraped, batch)) AS latest
    FROM search_requests JOIN scrapes ON scraped <= CAST(requested_at AS TIMESTAMPTZ)
    GROUP BY 1
),
listed AS (
    SELECT j.*, lower(j.job_title || ' ' || coalesce(c.company_name, '')) AS job_text FROM jobs j LEFT JOIN companies c USING (company_id)
),
counted AS (
    SELECT r.request_id, count(*) AS jobs_listed,
        count(*) FILTER (WHERE (coalesce(r.query_text, '') = '' OR contains(j.job_text, lower(r.query_text)))
            AND (coalesce(r.experience_level, '') = '' OR j.experience_level = r.experience_level)
            AND (coalesce(r.work_setup, '') = '' OR j.work_setup = r.work_setup)) AS matches
    FROM search_requests r JOIN listed j ON j.scraped_at <= CAST(r.requested_at AS TIMESTAMPTZ)
    GROUP BY 1
),
result AS (
    SELECT request_id, latest[1] AS last_scraped_at, latest[2] AS last_batch,
        coalesce(jobs_listed, 0) AS jobs_listed, coalesce(matches, 0) AS matches
    FROM search_requests LEFT JOIN last_scrape USING (request_id) LEFT JOIN counted USING (request_id)
)
SELECT * FROM result
