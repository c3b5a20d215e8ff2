-- hourly_scrape_counts: each batch against the latest scrape time of all batches before it.
records AS (
    SELECT DISTINCT batch, position, CAST(CASE WHEN regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}') THEN TRY_CAST(scraped_at AS TIMESTAMPTZ) END AS TIMESTAMPTZ) AS scraped
    FROM raw_postings
),
limits AS (
    SELECT batch, max(max(scraped)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS latest_allowed
    FROM records GROUP BY batch
),
result AS (
    SELECT date_trunc('hour', scraped) AS hour,
        count(*) FILTER (WHERE latest_allowed IS NULL OR date_trunc('hour', scraped) + INTERVAL 1 HOUR > latest_allowed) AS records,
        count(*) FILTER (WHERE date_trunc('hour', scraped) + INTERVAL 1 HOUR <= latest_allowed) AS late_records
    FROM records JOIN limits USING (batch) WHERE scraped IS NOT NULL GROUP BY 1
)
SELECT * FROM result
