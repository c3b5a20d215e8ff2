"""Monitoring of arriving scrape batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import parse_iso_date, parse_timestamp
from hirelens.functions.salary import parse_amount
from hirelens.functions.text import trim_ws
from hirelens.operators.ordering import first_per_key


def batch_arrival_stats(raw: DataFrame) -> DataFrame:
    """Per batch: records, duplicate rows, new and repeated URLs and the scrape time span.

    new_urls counts URLs whose first record in ingest order lies in the batch;
    repeat_urls counts URLs of the batch already present in an earlier batch. Both
    come from one aggregate of the first batch per URL, joined to the batch's URLs.
    """
    per_batch = raw.groupBy("batch").agg(
        F.count_distinct("position").alias("records"),
        (F.count(F.lit(1)) - F.count_distinct("position")).alias("duplicate_rows"),
        F.min(parse_timestamp(F.col("scraped_at"))).alias("first_scraped_at"),
        F.max(parse_timestamp(F.col("scraped_at"))).alias("last_scraped_at"),
    )
    first_batch = raw.groupBy("job_url").agg(F.min("batch").alias("_first"))
    urls = raw.select("batch", "job_url").distinct().join(first_batch, "job_url")
    url_stats = urls.groupBy("batch").agg(
        F.count_if(F.col("_first") == F.col("batch")).alias("new_urls"),
        F.count_if(F.col("_first") < F.col("batch")).alias("repeat_urls"),
    )
    return per_batch.join(url_stats, "batch").select(
        "batch", "records", "duplicate_rows", "new_urls", "repeat_urls", "first_scraped_at", "last_scraped_at"
    )


def batch_quality(raw: DataFrame) -> DataFrame:
    """Per batch, how much of what the scraper published fails to parse.

    Each distinct (batch, position) record counts once. A field counts as bad when
    it is published (not null, not blank) but does not parse: salary bounds as
    decimal numbers, the posting date as a calendar date, the scrape time as an
    ISO timestamp. Shares are fractions of the batch's records.
    """
    read = ["batch", "position", "salary_min", "salary_max", "posting_date", "scraped_at"]
    records = first_per_key(raw.select(*read), ["batch", "position"], [])

    def bad(col, parsed):
        given = F.col(col).isNotNull() & (trim_ws(F.col(col)) != "")
        return given & parsed.isNull()

    flags = records.select(
        "batch",
        (bad("salary_min", parse_amount(F.col("salary_min"))) | bad("salary_max", parse_amount(F.col("salary_max")))).alias("_salary"),
        bad("posting_date", parse_iso_date(F.col("posting_date"))).alias("_date"),
        bad("scraped_at", parse_timestamp(F.col("scraped_at"))).alias("_scraped"),
    )
    n = F.count(F.lit(1))
    return flags.groupBy("batch").agg(
        n.alias("records"),
        F.try_divide(F.count_if("_salary"), n).alias("bad_salary_share"),
        F.try_divide(F.count_if("_date"), n).alias("bad_date_share"),
        F.try_divide(F.count_if("_scraped"), n).alias("bad_scraped_at_share"),
    )
