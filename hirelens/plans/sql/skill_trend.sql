-- skill_trend: see the matching Spark job in hirelens.jobs.
dated AS (SELECT job_id, strftime(posting_date, '%Y-%m') AS posting_month FROM jobs WHERE posting_date IS NOT NULL),
month_jobs AS (SELECT posting_month, count(*) AS n FROM dated GROUP BY 1),
result AS (
    SELECT d.posting_month, s.skill_name AS skill, count(*) AS postings, count(*) * 1.0 / max(m.n) AS share_of_month
    FROM job_skills js JOIN dated d USING (job_id) JOIN skills s USING (skill_id) JOIN month_jobs m USING (posting_month)
    GROUP BY 1, 2
)
SELECT * FROM result
