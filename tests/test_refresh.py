import os
import tempfile

from pyspark.sql import functions as F

from hirelens import jobs
from hirelens.sources import tables


def test_unseen_pages_reach_the_warehouse_once(spark, sf001):
    before = {r["job_url"]: r for r in jobs.load_warehouse(spark, sf001).collect()}
    rejected = {r["job_url"] for r in jobs.load_rejects(spark, sf001).collect()}
    after = jobs.refresh_from_pages(spark, sf001).collect()
    seen = {r["link"] for r in tables.seen_links(spark, sf001).collect()}
    pages = jobs.extract_postings(spark, sf001).join(jobs.page_fetch_status(spark, sf001).select("page_id", "link"), "page_id")
    new = {}
    for r in sorted(pages.filter("status = 'ok'").collect(), key=lambda r: (r["scraped_at"], r["page_id"])):
        if r["link"] not in seen and r["job_url"] not in before and r["job_url"] not in rejected:
            new.setdefault(r["job_url"], r)
    loaded = [u for u, r in new.items() if (r["job_title"] or "").strip()]
    assert loaded
    added = sorted((r for r in after if r["job_url"] not in before), key=lambda r: r["job_id"])
    assert [(r["job_id"], r["job_url"]) for r in added] == list(enumerate(loaded, len(before) + 1))
    assert all(r["skill_count"] == len(set(new[r["job_url"]]["required_skills"] or [])) for r in added)
    kept = [r for r in after if r["job_url"] in before]
    assert len(kept) == len(before)
    assert all(r[c] == before[r["job_url"]][c] for r in kept for c in ("job_id", "company_id", "primary_location_id", "job_title"))
