"""Page jobs on the stored pages against a plain-Python reading of the same HTML.

The Python side reads hrefs and JSON-LD blocks with the standard library's HTML and
JSON parsers, independently of the Spark regexes.
"""

import html as htmllib
import json
import re
from html.parser import HTMLParser

import pytest

from hirelens import jobs
from hirelens.sources import tables

BASE = "https://board.example"
WS = r"[\s\x1c-\x1f]+"


class _Scripts(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        self.inside = tag == "script" and ("type", "application/ld+json") in attrs
        if self.inside:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside = False

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def _blocks(page):
    parser = _Scripts()
    parser.feed(page)
    parser.close()
    for block in parser.blocks:
        try:
            yield json.loads(block)
        except ValueError:
            pass


def _posting(page):
    for obj in _blocks(page):
        if isinstance(obj, dict) and obj.get("@type") == "JobPosting":
            return obj
    return None


def _text(desc):
    t = re.sub(r"<[^>]*>", " ", desc or "")
    return re.sub(WS, " ", htmllib.unescape(t)).strip()


@pytest.fixture(scope="module")
def pages(spark, sf001):
    return tables.job_pages(spark, sf001).collect()


def test_status_core_fields_and_text(spark, sf001, pages):
    want_status, want_core, want_desc = {}, {}, {}
    for p in pages:
        path = re.sub(r"^https?://[^/?#]*", "", p.url).split("?")[0].split("#")[0]
        if not re.fullmatch(r"/companies/[^/]+/jobs/[^/]+", path):
            continue
        if p.http_status != 200 or not p.html:
            want_status[p.page_id] = "error"
            continue
        post = _posting(p.html)
        want_status[p.page_id] = "ok" if post is not None else "no_posting"
        if post is None:
            continue
        org = post.get("hiringOrganization")
        org = org if isinstance(org, dict) else {}
        reqs = post.get("applicantLocationRequirements")
        names = [r.get("name") for r in reqs if isinstance(r, dict) and r.get("name")] if isinstance(reqs, list) else []
        want_core[p.page_id] = (
            post.get("title", "") or "",
            org.get("name", "") or "",
            "; ".join(str(n) for n in names) or None,
        )
        want_desc[p.page_id] = _text(post.get("description"))
    got_status = {r.page_id: r.status for r in jobs.page_fetch_status(spark, sf001).collect()}
    assert got_status == want_status
    got_core = {r.page_id: (r.job_title, r.company, r.country) for r in jobs.posting_core_fields(spark, sf001).collect()}
    assert got_core == want_core
    got_desc = {r.page_id: r.job_description for r in jobs.description_text(spark, sf001).collect()}
    assert got_desc == want_desc


class _Hrefs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.hrefs += [v for k, v in attrs if k == "href" and v is not None]


def test_crawl_frontier(spark, sf001, pages):
    seen = {r.link for r in tables.seen_links(spark, sf001).collect()}
    want = set()
    search = f"{BASE}/jobs/data-analyst"
    for p in pages:
        if p.http_status != 200 or not (p.url == search or p.url.startswith(search + "?")):
            continue
        parser = _Hrefs()
        parser.feed(p.html or "")
        for h in parser.hrefs:
            link = h.split("?")[0]
            if re.fullmatch(r"/companies/[^/]+/jobs/[^/]+", link) and link not in seen:
                want.add((BASE + link, "posting"))
        if "page=" not in p.url:
            nums = [int(n) for h in parser.hrefs for n in re.findall(r"[?&]page=(\d+)", h)]
            last = min(max(nums, default=1), 30)
            want |= {(f"{search}?page={n}", "search") for n in range(2, last + 1)}
    got = {(r.url, r.kind) for r in jobs.crawl_frontier(spark, sf001).collect()}
    assert got == want
