"""Where things stand: each job's pay range among its level's, and each search among what was known then."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import parse_timestamp
from hirelens.operators.running import as_of
from hirelens.plans import search
from hirelens.plans.dashboard import SALARY
from hirelens.plans.warehouse import Warehouse

PAY_STEP = 1000  # dollars, the width of a range of bounds that one task sorts
HOUR = 3600


def pay_position(wh: Warehouse) -> DataFrame:
    """Per salaried job: how many others of its level pay less, compete with its range, or pay more.

    Jobs below a range are those whose upper bound lies below its lower one, so their
    number follows from the rank of one bound among the others; no two ranges are compared.
    """
    ends = [F.col(c) for c in ("salary_min_usd_annual", "salary_max_usd_annual")]
    jobs = wh.jobs.filter(F.col(SALARY).isNotNull()).select(
        "job_id", "experience_level", F.least(*ends).alias("pay_low"), F.greatest(*ends).alias("pay_high")
    )

    def bounds(column: str) -> DataFrame:
        return jobs.select("*", F.col(column).alias("at"), F.floor(F.col(column) / PAY_STEP).alias("bucket"), F.lit(1).alias("n"))

    lower = as_of(bounds("pay_low").drop("n"), bounds("pay_high"), "at", "bucket", ["experience_level"], ["n"], inclusive=False)
    lower = lower.select("job_id", F.col("n").alias("lower"))
    reached = as_of(bounds("pay_high").drop("n"), bounds("pay_low"), "at", "bucket", ["experience_level"], ["n"]).drop("at", "bucket")
    levels = jobs.groupBy(F.col("experience_level").alias("_level")).agg(F.count(F.lit(1)).alias("_all"))
    found = reached.join(lower, "job_id").join(levels, F.col("experience_level").eqNullSafe(F.col("_level")))
    higher = F.col("_all") - F.col("n")
    return found.select(
        "job_id", "experience_level", "pay_low", "pay_high", "lower", (F.col("_all") - 1 - F.col("lower") - higher).alias("competing"), higher.alias("higher")
    )


def search_outcomes(wh: Warehouse, raw: DataFrame, requests: DataFrame) -> DataFrame:
    """Per search request: the last scrape before it, the jobs listed by then and those that matched.

    Times are compared to the microsecond; equal ones count as before. Records without a
    readable scrape time are left out.
    """
    hour = F.floor(F.unix_seconds("at") / HOUR)
    asked = search.read_requests(requests.withColumn("at", F.col("requested_at"))).withColumn("bucket", hour)
    listed = search.listing(wh).filter("scraped_at is not null").withColumn("at", F.col("scraped_at"))
    scraped = raw.select(parse_timestamp(F.col("scraped_at")).alias("at"), "batch", F.lit(0).alias("jobs_listed"))
    scraped = scraped.filter("at is not null").unionByName(listed.select("at", F.lit(1).alias("jobs_listed")), allowMissingColumns=True)
    known = as_of(asked, scraped.withColumn("bucket", hour), "at", "bucket", totals=["jobs_listed"], latest=["batch"])

    texts = asked.filter(F.col("text") != "").select("text").distinct()
    found = search.with_text(listed, texts).select("text", "at", "experience_level", "work_setup")
    found = found.unionByName(listed.select(F.lit("").alias("text"), "at", "experience_level", "work_setup"))
    keys = ["text", "level", "setup"]
    wanted = asked.select(*keys).distinct()
    events = search.by_filter(found).join(wanted, keys, "left_semi")
    events = events.select(*keys, "at", hour.alias("bucket"), F.lit(1).alias("matches"))
    matched = as_of(known, events, "at", "bucket", keys, ["matches"])
    return matched.select(
        "request_id", F.col("latest_at").alias("last_scraped_at"), F.col("latest_batch").alias("last_batch"), "jobs_listed", "matches"
    )
