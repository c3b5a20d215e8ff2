"""Extraction from stored pages. The pages below are made up for the tests."""

import json

from pyspark.sql import functions as F

from hirelens.plans import crawl

BASE = "https://board.example"


def ld(obj):
    """A block as sites publish it: a closing tag inside a JSON string is escaped."""
    text = obj if isinstance(obj, str) else json.dumps(obj).replace("</", "<\\/")
    return '<script type="application/ld+json">' + text + "</script>"


POSTING = {
    "@context": "https://schema.org",
    "@type": "JobPosting",
    "title": "Data Analyst",
    "description": "<p>SQL &amp; Python</p>&nbsp;&lt;b&gt; hybrid<script>var t='R&D';</script>",
    "hiringOrganization": {"@type": "Organization", "name": "Acme", "url": "https://acme.example"},
    "applicantLocationRequirements": [{"name": "Poland"}, {"name": ""}, {"name": "Spain"}],
    "jobLocation": {"address": {"addressLocality": "Kraków"}},
    "baseSalary": {"currency": "EUR", "value": {"minValue": "50000", "maxValue": 60000, "unitText": "YEAR"}},
    "experienceRequirements": {"monthsOfExperience": 12.9},
    "jobLocationType": "TELECOMMUTE",
    "employmentType": "FULL_TIME",
    "datePosted": "2026-04-30T23:30:00-05:00",
}


def pages(spark):
    org = {"@type": "Organization", "name": "Acme"}
    string_fields = dict(POSTING, hiringOrganization="Acme", baseSalary="competitive", applicantLocationRequirements={"name": "Poland"})
    rows = [
        (1, f"{BASE}/companies/acme/jobs/a-1", 200, "<html>" + ld(org) + ld('{"@type": "JobPosting", "title": broken') + ld(POSTING) + ld(dict(POSTING, title="second")) + "</html>"),
        (2, f"{BASE}/companies/acme/jobs/a-2", 200, "<!-- " + ld(POSTING) + " -->" + ld([POSTING]) + ld({"@graph": [POSTING]})),
        (3, f"{BASE}/companies/acme/jobs/a-3", 500, ""),
        (4, f"{BASE}/companies/acme/jobs/a-4", None, None),
        (5, f"{BASE}/companies/acme/jobs/a-5", 200, ld(string_fields)),
        (6, f"{BASE}/jobs/data-analyst", 200, "not a posting page"),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, http_status int, html string").withColumn(
        "fetched_at", F.current_timestamp()
    )


def test_crawl_frontier(spark):
    html = (
        '<a href="/companies/a/jobs/b?x=1&amp;y=2">1</a><a href="/companies/a/jobs/b">2</a>'
        '<a href="/companies/a/jobs/c/">3</a><a href="https://h/companies/a/jobs/d">4</a>'
        '<a href="/companies/a/jobs/seen">5</a><!-- <a href="/companies/a/jobs/hidden">h</a> -->'
        '<a href="/jobs/data-analyst?q=a&amp;page=45">45</a><a href="/jobs/data-analyst?page=2">2</a>'
    )
    rows = [
        (1, f"{BASE}/jobs/data-analyst", 200, html),
        (2, f"{BASE}/jobs/data-analyst?page=2", 200, '<a href="/companies/z/jobs/q">q</a><a href="?page=99">x</a>'),
        (3, f"{BASE}/jobs/data-analyst?q=x", 200, "<p>no links</p>"),
    ]
    pg = spark.createDataFrame(rows, "page_id long, url string, http_status int, html string")
    seen = spark.createDataFrame([("/companies/a/jobs/seen",)], "link string")
    got = {(r.url, r.kind) for r in crawl.crawl_frontier(pg, seen).collect()}
    want = {(f"{BASE}/companies/a/jobs/b", "posting"), (f"{BASE}/companies/z/jobs/q", "posting")}
    want |= {(f"{BASE}/jobs/data-analyst?page={n}", "search") for n in range(2, 31)}
    assert got == want


def test_every_form_of_anchor_href_is_read(spark):
    html = """<a data-href="/no" class=x href='/single?a=1&amp;b="2"'>x</a><A HREF=/bare>y</A><a title="a > b href='/no'" href = "/double"/>
    <a hrefs="/no">n</a><abbr href="/no">n</abbr><a name=q>n</a><a/href="/slash"><a href>n</a><a href="">e</a><!-- <a href="/no"> -->"""
    got = spark.createDataFrame([(html,)], "html string").select(crawl.hrefs(F.col("html")).alias("h")).first().h
    assert got == ['/single?a=1&b="2"', "/bare", "/double", "/slash", ""]


def test_links_after_a_script_that_opens_a_comment(spark):
    html = """<script>var a="<!--", b='<a href="/companies/x/jobs/no-1">'</script><a href="/companies/a/jobs/b-1">made up</a><!-- -->"""
    search = spark.createDataFrame([(1, f"{BASE}/jobs/data-analyst", 200, html)], "page_id long, url string, http_status int, html string")
    seen = spark.createDataFrame([], "link string")
    assert [tuple(r) for r in crawl.crawl_frontier(search, seen).collect()] == [(f"{BASE}/companies/a/jobs/b-1", "posting")]
