-- batch_quality: see the matching Spark job in hirelens.jobs.
recs AS (
    SELECT DISTINCT ON (batch, position) batch, position, salary_min, salary_max, posting_date, scraped_at
    FROM raw_postings ORDER BY batch, position
),
t AS (
    SELECT batch,
        regexp_replace(salary_min, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS mn,
        regexp_replace(salary_max, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS mx,
        regexp_replace(posting_date, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS pd_t,
        regexp_replace(scraped_at, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS sa_t,
        posting_date, scraped_at
    FROM recs
),
f AS (
    SELECT batch,
        (coalesce(mn, '') <> '' AND NOT regexp_full_match(mn, '[+-]?(\d+(\.\d*)?|\.\d+)'))
          OR (coalesce(mx, '') <> '' AND NOT regexp_full_match(mx, '[+-]?(\d+(\.\d*)?|\.\d+)')) AS bad_salary,
        coalesce(pd_t, '') <> '' AND (NOT regexp_full_match(posting_date, '\d{4}-\d{2}-\d{2}(T.*)?')
          OR TRY_CAST(substr(posting_date, 1, 10) AS DATE) IS NULL) AS bad_date,
        coalesce(sa_t, '') <> '' AND (NOT regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')
          OR TRY_CAST(scraped_at AS TIMESTAMPTZ) IS NULL) AS bad_scraped
    FROM t
),
result AS (
    SELECT batch, count(*) AS records,
        count(*) FILTER (WHERE bad_salary) * 1.0 / count(*) AS bad_salary_share,
        count(*) FILTER (WHERE bad_date) * 1.0 / count(*) AS bad_date_share,
        count(*) FILTER (WHERE bad_scraped) * 1.0 / count(*) AS bad_scraped_at_share
    FROM f GROUP BY 1
)
SELECT * FROM result
