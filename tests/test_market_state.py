"""Jobs about what was open, listed or asked for at some time, against plain readings of the same rows."""

import collections
import itertools
import random
from datetime import datetime, timedelta
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from hirelens import jobs
from hirelens.operators.running import as_of
from hirelens.plans import bundles, crawl, pay_models
from hirelens.plans.warehouse import open_warehouse
from hirelens.sources import tables


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_totals_equal_a_plain_count(spark, inclusive):
    draw = random.Random(5)
    events = [(draw.choice(["a", "b", None]), draw.randint(0, 60), draw.randint(1, 9), draw.choice(["x", "y", "z"])) for _ in range(300)]
    points = [(i, draw.choice(["a", "b", None, "c"]), draw.randint(-5, 70)) for i in range(80)]
    bucket = F.floor(F.col("at") / 7)
    found = as_of(
        spark.createDataFrame(points, "id int, k string, at int").withColumn("bucket", bucket),
        spark.createDataFrame(events, "k string, at int, n int, name string").withColumn("bucket", bucket),
        "at", "bucket", ["k"], ["n"], ["name"], inclusive,
    )
    got = {r["id"]: (r["n"], r["latest_at"], r["latest_name"]) for r in found.collect()}
    expected = {}
    for i, key, at in points:
        before = [e for e in events if e[0] == key and (e[1] <= at if inclusive else e[1] < at)]
        last = max(((e[1], e[3]) for e in before), default=(None, None))
        expected[i] = (sum(e[2] for e in before), *last)
    assert got == expected


class _Anchors(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.links = []
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        if tag == "a" and dict(attrs).get("href"):
            self.links.append(dict(attrs)["href"])


def _plain_changes(rows):
    """Crawl by crawl in plain Python; links are taken from anchors by the standard HTML parser."""
    crawls = []
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["page_id"])):
        if r["url"] != "https://board.example/jobs/data-analyst" and not r["url"].startswith("https://board.example/jobs/data-analyst?"):
            continue
        if "page=" not in r["url"]:
            crawls.append((r["page_id"], set(), collections.defaultdict(bool)))
        if not crawls:
            continue
        _, links, read = crawls[-1]
        read[r["url"]] |= r["http_status"] == 200
        if r["http_status"] == 200:
            paths = [h.split("?")[0] for h in _Anchors(r["html"]).links]
            links |= {p for p in paths if len(p.split("/")) == 5 and p.startswith("/companies/") and p.split("/")[3] == "jobs" and all(p.split("/")[1:])}
    out, before = set(), set()
    for crawl_id, links, read in crawls:
        gone = "lost" if all(read.values()) else "unknown"
        out |= {(crawl_id, p, "kept" if p in before else "added") for p in links}
        out |= {(crawl_id, p, gone) for p in before - links}
        before = links
    return out


def test_board_changes_follow_the_crawls(spark, sf001):
    pages = tables.job_pages(spark, sf001)
    assert {tuple(r) for r in jobs.board_changes(spark, sf001).collect()} == _plain_changes(pages.collect())


def test_a_crawl_with_an_unread_page_loses_nothing_for_sure(spark):
    base, start = "https://board.example/jobs/data-analyst", datetime(2026, 3, 1)
    link = lambda n: f'<a href="/companies/c/jobs/j-{n}">made up for the test</a>'
    rows = [
        (9, f"{base}?page=2", 200, link(9)),  # before the first crawl
        (1, base, 200, link(1) + link(2)),
        (2, base, 500, ""),
        (3, f"{base}?page=2", 200, link(2)),
        (4, f"{base}?sort=new", 200, link(3)),
        (5, f"{base}?page=2", None, None),
        (6, f"{base}?page=2", 200, link(2)),  # read at the second try
        (7, base, 200, ""),
    ]
    rows = [(i, u, s, h, start + timedelta(minutes=n)) for n, (i, u, s, h) in enumerate(rows)]
    pages = spark.createDataFrame(rows, "page_id long, url string, http_status int, html string, fetched_at timestamp")
    got = {tuple(r) for r in crawl.board_changes(pages).collect()}
    at = lambda n: f"/companies/c/jobs/j-{n}"
    assert got == {
        (1, at(1), "added"), (1, at(2), "added"), (2, at(1), "unknown"), (2, at(2), "kept"),
        (4, at(2), "kept"), (4, at(3), "added"), (7, at(2), "lost"), (7, at(3), "lost"),
    }
    assert crawl.board_changes(pages.limit(0)).collect() == []


def test_skill_bundles_equal_brute_force(spark, sf001):
    wh = open_warehouse(spark, sf001)
    names = {r["skill_id"]: r["skill_name"] for r in wh.skills.collect()}
    skills = collections.defaultdict(set)
    for r in wh.job_skills.collect():
        skills[r["job_id"]].add(names[r["skill_id"]])
    pay = {r["job_id"]: r["salary_avg_usd_annual"] for r in wh.jobs.select("job_id", "salary_avg_usd_annual").collect()}
    for share, least in ((0.01, 3), (0.2, 3)):
        held = collections.defaultdict(list)
        for job, named in skills.items():
            for size in range(2, len(named) + 1):
                for bundle in itertools.combinations(sorted(named), size):
                    held["; ".join(bundle), size].append(pay[job])
        expected = {}
        for (bundle, size), found in held.items():
            if len(found) >= least and len(found) / len(pay) >= share:
                paid = [p for p in found if p is not None]
                mean = pytest.approx(sum(paid) / len(paid)) if paid else None
                expected[bundle] = (size, len(found), pytest.approx(len(found) / len(pay)), len(paid), mean)
        assert {r[0]: tuple(r[1:]) for r in bundles.skill_bundles(wh, share, least).collect()} == expected


def test_employers_by_period_are_close_to_exact_counts(spark, sf001):
    rows = jobs.jobs_enriched(spark, sf001).filter("posting_date is not null").select("job_id", "company_name", F.date_format("posting_date", "yyyy-MM").alias("m"))
    wh = open_warehouse(spark, sf001)
    countries = {(r["job_id"], r["country_name"]) for r in wh.job_locations.join(wh.locations, "location_id").collect()}
    found = {r["job_id"]: (r["m"], r["company_name"]) for r in rows.collect()}
    listed = collections.defaultdict(list)
    for job, country in [*countries, *((job, None) for job in found)]:
        if job in found:
            listed[country].append(found[job])
    got = {tuple(r[:3]): (r[3], r[4]) for r in jobs.employers_by_period(spark, sf001).collect()}
    assert len(got) == sum(len({m for m, _ in v}) * (len({m for m, _ in v}) + 1) // 2 for v in listed.values())
    for (country, first, last), (postings, companies) in got.items():
        inside = [c for m, c in listed[country] if first <= m <= last]
        assert postings == len(inside)
        exact = len({c for c in inside if c is not None})
        assert abs(companies - exact) <= 0.05 * exact


def test_an_estimate_does_not_follow_the_jobs_own_pay(spark, sf001):
    """Changing one salary moves no estimate of its own job, wherever the lower limit comes from."""
    wh = open_warehouse(spark, sf001)
    target = wh.jobs.filter("salary_avg_usd_annual between 15000 and 300000").agg(F.min("job_id")).first()[0]

    def estimate(pay):
        changed = F.when(F.col("job_id") == target, F.lit(pay)).otherwise(F.col("salary_avg_usd_annual"))
        other = type(wh)(**{**wh.__dict__, "jobs": wh.jobs.withColumn("salary_avg_usd_annual", changed)})
        return pay_models.salary_estimates(other).filter(F.col("job_id") == target).first()["estimate"]

    assert estimate(15000.0) == pytest.approx(estimate(300000.0), rel=1e-12)
