-- Clean postings and the warehouse, written independently of the Spark plans.
-- Whitespace: Unicode separators, ASCII controls \t..\r, the separators \x1c-\x1f and NEL.
ws_clean AS (
    SELECT *,
        nullif(trim(regexp_replace(job_title, '[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+', ' ', 'g')), '') AS t_clean,
        nullif(trim(regexp_replace(company, '[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+', ' ', 'g')), '') AS c_clean,
        regexp_replace(salary_min, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS smin_t,
        regexp_replace(salary_max, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS smax_t,
        row_number() OVER (PARTITION BY job_url ORDER BY batch, position) AS rn
    FROM raw_postings
),
rates AS (
    SELECT currency, units_per_usd FROM fx_rates
    UNION ALL
    SELECT 'USD', 1.0 WHERE NOT EXISTS (SELECT 1 FROM fx_rates WHERE currency = 'USD')
),
first_rec AS (
    SELECT w.*, r.units_per_usd,
        CASE upper(salary_period) WHEN 'YEAR' THEN 1 WHEN 'MONTH' THEN 12 WHEN 'WEEK' THEN 52
             WHEN 'DAY' THEN 260 WHEN 'HOUR' THEN 2080 ELSE 1 END AS mult
    FROM ws_clean w LEFT JOIN rates r ON w.salary_currency = r.currency
    WHERE rn = 1
),
clean AS (
    SELECT
        batch, position, job_url,
        t_clean AS job_title_clean,
        c_clean AS company_clean,
        company_url, city, country,
        CASE WHEN country IS NULL OR country = '' THEN NULL
             ELSE regexp_replace(string_split(country, ';')[1], '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') END AS primary_country,
        CAST(CASE WHEN country IS NULL OR country = '' THEN 0 ELSE len(string_split(country, ';')) END AS INTEGER) AS country_count,
        salary_currency, salary_period,
        round_even(CASE WHEN regexp_full_match(smin_t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(smin_t AS DOUBLE) END * mult / units_per_usd, 2) AS salary_min_usd_annual,
        round_even(CASE WHEN regexp_full_match(smax_t, '[+-]?(\d+(\.\d*)?|\.\d+)') THEN CAST(smax_t AS DOUBLE) END * mult / units_per_usd, 2) AS salary_max_usd_annual,
        employment_type, work_setup, experience_level, required_skills,
        CAST(coalesce(len(required_skills), 0) AS INTEGER) AS skill_count,
        coalesce(job_description, '') AS job_description,
        CASE WHEN regexp_full_match(posting_date, '\d{4}-\d{2}-\d{2}(T.*)?') THEN TRY_CAST(substr(posting_date, 1, 10) AS DATE) END AS posting_date,
        CASE WHEN regexp_full_match(valid_through, '\d{4}-\d{2}-\d{2}(T.*)?') THEN TRY_CAST(substr(valid_through, 1, 10) AS DATE) END AS valid_through,
        CASE WHEN regexp_matches(scraped_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}') THEN TRY_CAST(scraped_at AS TIMESTAMPTZ) END AS scraped_at
    FROM first_rec
),
clean_full AS (
    SELECT *, coalesce((salary_min_usd_annual + salary_max_usd_annual) / 2, salary_min_usd_annual, salary_max_usd_annual) AS salary_avg_usd_annual
    FROM clean
),
loadable AS (SELECT * FROM clean_full WHERE job_title_clean IS NOT NULL),
rejects AS (
    SELECT job_url, batch, position, 'title_missing' AS reason FROM clean_full WHERE job_title_clean IS NULL
),
jobs_num AS (SELECT *, row_number() OVER (ORDER BY batch, position) AS job_id FROM loadable),
company_first AS (
    SELECT company_clean AS name, company_url, batch, position,
           row_number() OVER (PARTITION BY company_clean ORDER BY batch, position) AS k
    FROM loadable WHERE company_clean IS NOT NULL
),
companies AS (
    SELECT row_number() OVER (ORDER BY batch, position) AS company_id, name AS company_name, company_url
    FROM company_first WHERE k = 1
),
skill_mention AS (
    SELECT batch, position, job_url, unnest(required_skills) AS name, generate_subscripts(required_skills, 1) AS idx
    FROM loadable
),
skill_first AS (
    SELECT name, batch, position, idx, row_number() OVER (PARTITION BY name ORDER BY batch, position, idx) AS k
    FROM skill_mention WHERE name IS NOT NULL
),
skills AS (
    SELECT row_number() OVER (ORDER BY batch, position, idx) AS skill_id, name AS skill_name FROM skill_first WHERE k = 1
),
loc_raw AS (
    SELECT batch, position, job_url, unnest(string_split(country, ';')) AS item, generate_subscripts(string_split(country, ';'), 1) AS idx
    FROM loadable WHERE country IS NOT NULL AND country <> ''
),
loc_mention AS (
    SELECT batch, position, job_url, idx,
           regexp_replace(item, '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS name
    FROM loc_raw
),
loc_first AS (
    SELECT name, batch, position, idx, row_number() OVER (PARTITION BY name ORDER BY batch, position, idx) AS k
    FROM loc_mention WHERE name <> ''
),
locations AS (
    SELECT row_number() OVER (ORDER BY batch, position, idx) AS location_id, name AS country_name FROM loc_first WHERE k = 1
),
jobs AS (
    SELECT j.job_id, j.job_url, j.job_title_clean AS job_title, c.company_id, l.location_id AS primary_location_id, j.city,
           j.salary_min_usd_annual, j.salary_max_usd_annual, j.salary_avg_usd_annual, j.salary_currency, j.salary_period,
           j.employment_type, j.work_setup, j.experience_level, j.job_description, j.posting_date, j.valid_through, j.scraped_at
    FROM jobs_num j
    LEFT JOIN companies c ON j.company_clean = c.company_name
    LEFT JOIN locations l ON j.primary_country = l.country_name
),
job_skills AS (
    SELECT DISTINCT j.job_id, s.skill_id
    FROM skill_mention m JOIN jobs_num j ON m.job_url = j.job_url JOIN skills s ON m.name = s.skill_name
),
job_locations AS (
    SELECT DISTINCT j.job_id, l.location_id
    FROM loc_mention m JOIN jobs_num j ON m.job_url = j.job_url JOIN locations l ON m.name = l.country_name
)
