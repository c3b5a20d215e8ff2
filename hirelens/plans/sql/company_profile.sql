-- company_profile: see the matching Spark job in hirelens.jobs.
cj AS (SELECT job_id, company_id, salary_avg_usd_annual FROM jobs WHERE company_id IS NOT NULL),
base AS (SELECT company_id, count(*) AS postings, avg(salary_avg_usd_annual) AS avg_salary FROM cj GROUP BY 1),
nc AS (SELECT cj.company_id, count(DISTINCT jl.location_id) AS n_countries FROM cj JOIN job_locations jl USING (job_id) GROUP BY 1),
sk AS (
    SELECT cj.company_id, s.skill_name, count(*) AS n,
           row_number() OVER (PARTITION BY cj.company_id ORDER BY count(*) DESC, s.skill_name) AS r
    FROM cj JOIN job_skills js USING (job_id) JOIN skills s USING (skill_id) GROUP BY 1, 2
),
result AS (
    SELECT c.company_name, b.postings, b.avg_salary, coalesce(nc.n_countries, 0) AS n_countries, sk.skill_name AS top_skill
    FROM base b JOIN companies c USING (company_id) LEFT JOIN nc USING (company_id)
    LEFT JOIN sk ON sk.company_id = b.company_id AND sk.r = 1
)
SELECT * FROM result
