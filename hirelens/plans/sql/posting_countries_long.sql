-- posting_countries_long: see the matching Spark job in hirelens.jobs.
result AS (
    SELECT job_url, CAST(generate_subscripts(string_split(country, ';'), 1) AS INTEGER) AS ordinal,
           regexp_replace(unnest(string_split(country, ';')), '^[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+|[\pZ\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS country
    FROM clean_full WHERE country IS NOT NULL AND country <> ''
)
SELECT * FROM result
