"""How postings change from scrape to scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.plans.clean import normalise

TRACKED = ["job_title_clean", "company_clean", "salary_min_usd_annual", "salary_max_usd_annual"]


def posting_history(raw: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """One row per version of a posting: a longest run of records with equal title, employer and pay."""
    records = normalise(raw.dropDuplicates(["batch", "position"]), fx_rates).select("job_url", "batch", "position", *TRACKED)
    scrapes = Window.partitionBy("job_url").orderBy("batch", "position")
    values = F.struct(*TRACKED)
    changed = F.row_number().over(scrapes).eqNullSafe(1) | ~F.lag(values).over(scrapes).eqNullSafe(values)
    versions = records.withColumn("_changed", changed.cast("long")).withColumn("version", F.sum("_changed").over(scrapes))
    runs = versions.groupBy("job_url", "version").agg(
        *[F.first(c).alias(c) for c in TRACKED],
        F.min("batch").alias("first_batch"),
        F.max("batch").alias("last_batch"),
        F.count(F.lit(1)).alias("records"),
    )
    last = F.max("version").over(Window.partitionBy("job_url"))
    return runs.select("job_url", "version", *TRACKED, "first_batch", "last_batch", "records", (F.col("version") == last).alias("is_current"))
