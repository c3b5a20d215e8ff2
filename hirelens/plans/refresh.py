"""Newly stored posting pages into the warehouse, as one more batch after those scraped before.

The records of unseen pages are cleaned like any other batch and added to the clean records
of the warehouse; a URL that it knows, loaded or rejected, stays as it is. Ids follow the
order of batches, so earlier jobs and names keep theirs and new ones continue. The new
batch, the new seen set and the rows that it adds to the tables lie in one version folder
and are published together; the rows of earlier versions are read where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions.dates import parse_timestamp
from hirelens.operators.ordering import dense_ids
from hirelens.plans import clean, extract, warehouse


def new_batch(statuses: DataFrame, seen: DataFrame, vocabulary: DataFrame, last_batch: str | None) -> DataFrame:
    """Raw records of the ok pages whose link is not in ``seen``, by fetch time, then page id.

    The batch is named after the latest fetch; if that would not sort after
    ``last_batch``, its name extends that one's.
    """
    unseen = extract.ok_postings(statuses).join(seen.select("link"), "link", "left_anti")
    last = F.lit(last_batch or "")
    name = F.when(F.col("batch") > last, F.col("batch")).otherwise(F.concat(last, F.lit("_pages")))
    records = extract.extract_postings(unseen, vocabulary).drop("position", "status").withColumn("batch", name)
    timed = records.withColumn("_fetched", F.coalesce(F.unix_micros(parse_timestamp(F.col("scraped_at"))), F.lit(0)))
    return dense_ids(timed, "batch", "_fetched", ("page_id",), id_col="position", start=0).drop("_fetched", "page_id")


def refresh_from_pages(
    spark: SparkSession,
    wh: warehouse.Warehouse,
    statuses: DataFrame,
    seen: DataFrame,
    vocabulary: DataFrame,
    fx_rates: DataFrame,
    last_batch: str | None,
    version_dir: str,
) -> warehouse.Warehouse:
    """Publish ``wh`` with the postings of unseen pages in ``version_dir``, beside ``raw_batches`` and ``seen_links``."""
    batches = f"{version_dir}/raw_batches"
    new_batch(statuses, seen, vocabulary, last_batch).write.mode("overwrite").partitionBy("batch").parquet(batches)
    extract.updated_seen_links(seen, statuses).write.mode("overwrite").parquet(f"{version_dir}/seen_links")
    raw = spark.read.schema(schemas.RAW_POSTINGS).parquet(batches)
    added = clean.clean_records(raw, fx_rates).join(wh.clean.select("job_url"), "job_url", "left_anti")
    warehouse.add_records(spark, wh, added, version_dir, {"after": last_batch})
    return warehouse.read_version(spark, version_dir)


def counted_jobs(wh: warehouse.Warehouse) -> DataFrame:
    """One row per job with its numbers of skills and countries."""
    skills = wh.job_skills.groupBy("job_id").agg(F.count(F.lit(1)).alias("skill_count"))
    countries = wh.job_locations.groupBy("job_id").agg(F.count(F.lit(1)).alias("country_count"))
    return wh.jobs.join(skills, "job_id", "left").join(countries, "job_id", "left").select(
        "job_id",
        "job_url",
        "job_title",
        "company_id",
        "primary_location_id",
        "salary_avg_usd_annual",
        "employment_type",
        "work_setup",
        "experience_level",
        "posting_date",
        "scraped_at",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("skill_count", "country_count")],
    )
