"""Crawls from stored search pages: what to fetch next, and what each crawl found new or gone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.jsonld import extract_outside
from hirelens.operators.ordering import dense_ids
from hirelens.operators.running import as_of
from hirelens.plans.extract import BASE_URL

SEARCH_PATH = "/jobs/data-analyst"
LINK_PATTERN = r"^/companies/[^/]+/jobs/[^/]+$"
# An anchor's attributes are read one by one, so that only one named href counts and a
# quoted value may hold anything; values are quoted either way or bare.
VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]++)"""
HREF = rf"""<a(?=[\s/])(?:[\s/]++(?!href[\s=/>])[^\s=>/]++(?:\s*+=\s*+{VALUE})?)*+[\s/]++href\s*+=\s*+({VALUE})"""


def hrefs(html: Column) -> Column:
    """Anchor hrefs outside HTML comments and scripts, with &amp; read as &."""
    return F.transform(
        extract_outside(html, HREF),
        lambda h: F.replace(F.regexp_replace(h, r"^[\"']|[\"']$", ""), F.lit("&amp;"), F.lit("&")),
    )


def is_search_page(url: Column, base_url: str = BASE_URL, search_path: str = SEARCH_PATH) -> Column:
    return (url == base_url + search_path) | url.startswith(f"{base_url}{search_path}?")


def posting_links(hrefs: Column) -> Column:
    """The relative posting paths among hrefs, cut at the first ?."""
    return F.filter(F.transform(hrefs, lambda h: F.substring_index(h, "?", 1)), lambda link: link.rlike(LINK_PATTERN))


def crawl_frontier(
    pages: DataFrame,
    seen: DataFrame,
    base_url: str = BASE_URL,
    search_path: str = SEARCH_PATH,
    max_pages: int = 30,
) -> DataFrame:
    """(url, kind): unseen posting URLs (kind posting) and result pages 2..N (kind search)."""
    search_url = base_url + search_path
    search = pages.filter((F.col("http_status") == 200) & is_search_page(F.col("url"), base_url, search_path))
    search = search.select("url", hrefs(F.col("html")).alias("hrefs"))

    links = (
        search.select(F.explode(posting_links(F.col("hrefs"))).alias("link"))
        .distinct()
        .join(seen.select("link"), "link", "left_anti")
        .select(F.concat(F.lit(base_url), F.col("link")).alias("url"), F.lit("posting").alias("kind"))
    )

    first_pages = search.filter(~F.col("url").rlike(r"[?&]page="))
    page_numbers = F.transform(
        F.flatten(F.transform("hrefs", lambda h: F.regexp_extract_all(h, F.lit(r"[?&]page=(\d+)"), 1))),
        lambda n: n.try_cast("double"),
    )
    last = F.least(F.coalesce(F.array_max(page_numbers), F.lit(1.0)), F.lit(float(max_pages))).cast("int")
    follow = (
        first_pages.select(last.alias("n"))
        .filter(F.col("n") >= 2)
        .select(F.explode(F.sequence(F.lit(2), F.col("n"))).alias("p"))
        .select(
            F.concat(F.lit(search_url + "?page="), F.col("p").cast("string")).alias("url"), F.lit("search").alias("kind")
        )
    )
    return links.unionByName(follow).distinct()


def board_changes(pages: DataFrame) -> DataFrame:
    """(crawl_id, link, change): each crawl's posting links against those of the crawl before.

    A search page without a page number starts a crawl, which lasts until the next start;
    its page_id names the crawl. ``change`` is ``added``, ``kept`` or ``lost``; links that
    are missing from a crawl with an unread page are ``unknown`` instead of lost.
    """
    search = pages.filter(is_search_page(F.col("url"))).select(
        "url", "html", (F.col("http_status") == 200).alias("read"), F.struct("fetched_at", "page_id").alias("at")
    )
    search = search.withColumn("bucket", F.floor(F.unix_seconds("at.fetched_at") / 3600))
    starts = search.filter(~F.contains("url", F.lit("page="))).select("at", "bucket", F.col("at.page_id").alias("crawl_id"))
    seconds = starts.select("crawl_id", F.unix_micros("at.fetched_at").alias("place"), F.lit(0).alias("board"))
    numbers = dense_ids(seconds, "board", "place", ("crawl_id",), id_col="number", bucket_rows=86_400_000_000)
    paged = as_of(search, starts, "at", "bucket", latest=["crawl_id"]).filter("latest_crawl_id is not null")
    paged = paged.join(numbers.select(F.col("crawl_id").alias("latest_crawl_id"), "number"), "latest_crawl_id")

    read = paged.groupBy("number", "url").agg(F.bool_or(F.coalesce("read", F.lit(False))).alias("read"))
    partial = read.groupBy("number").agg((~F.bool_and("read")).alias("partial"))
    links = paged.filter("read").select("number", F.explode(posting_links(hrefs(F.col("html")))).alias("link"))
    sides = links.select("number", "link", F.lit(True).alias("now"), F.lit(False).alias("before"))
    sides = sides.unionByName(links.select(F.col("number") + 1, "link", F.lit(False), F.lit(True)).toDF(*sides.columns))
    sides = sides.groupBy("number", "link").agg(F.bool_or("now").alias("now"), F.bool_or("before").alias("before"))
    change = F.when(F.col("now") & F.col("before"), "kept").when(F.col("now"), "added").when(F.col("partial"), "unknown").otherwise("lost")
    # Links of the last crawl have no later crawl to be compared with; the joins drop them.
    return sides.join(numbers.select("number", "crawl_id"), "number").join(partial, "number").select("crawl_id", "link", change.alias("change"))
