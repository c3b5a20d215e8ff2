"""Cleaning: raw scrape batches to one normalised record per posting URL.

The first record of each ``job_url`` in ingest order (batch name, then position)
wins. Names are whitespace-normalised, dates keep their written day, salaries
become annual US dollars and country lists are split into long tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import dates, salary, text
from hirelens.operators.ordering import first_rows

CLEAN_COLUMNS = [
    "job_url",
    "job_title_clean",
    "company_clean",
    "company_url",
    "city",
    "country",
    "primary_country",
    "country_count",
    "salary_currency",
    "salary_period",
    "salary_min_usd_annual",
    "salary_max_usd_annual",
    "salary_avg_usd_annual",
    "employment_type",
    "work_setup",
    "experience_level",
    "required_skills",
    "skill_count",
    "job_description",
    "posting_date",
    "valid_through",
    "scraped_at",
]


def pricing_rates(fx_rates: DataFrame) -> DataFrame:
    """The rates pricing uses: the supplied table, with USD at 1.0 when it is missing."""
    usd = fx_rates.sparkSession.createDataFrame([("USD", 1.0)], "currency string, units_per_usd double")
    return fx_rates.select("currency", "units_per_usd").unionByName(
        usd.join(fx_rates.select("currency"), "currency", "left_anti")
    )


def _country_items(country):
    return F.split(country, ";", -1)


def normalise(records: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Apply the cleaning rules to raw records; keeps ``batch`` and ``position``."""
    rates = pricing_rates(fx_rates).withColumnRenamed("currency", "_rate_currency")
    # One row per currency code: a bounded table, so it is broadcast to every task.
    joined = records.join(
        F.broadcast(rates), records["salary_currency"] == F.col("_rate_currency"), "left"
    )
    has_country = F.col("country").isNotNull() & (F.col("country") != "")
    items = _country_items(F.col("country"))
    usd_min = salary.to_usd(
        salary.annualize(salary.parse_amount(F.col("salary_min")), F.col("salary_period")),
        F.col("units_per_usd"),
    )
    usd_max = salary.to_usd(
        salary.annualize(salary.parse_amount(F.col("salary_max")), F.col("salary_period")),
        F.col("units_per_usd"),
    )
    out = joined.select(
        "batch",
        "position",
        "job_url",
        text.clean_name(F.col("job_title")).alias("job_title_clean"),
        text.clean_name(F.col("company")).alias("company_clean"),
        "company_url",
        "city",
        "country",
        F.when(has_country, text.trim_ws(items.getItem(0))).alias("primary_country"),
        F.when(has_country, F.size(items)).otherwise(F.lit(0)).cast("int").alias("country_count"),
        "salary_currency",
        "salary_period",
        usd_min.alias("salary_min_usd_annual"),
        usd_max.alias("salary_max_usd_annual"),
        "employment_type",
        "work_setup",
        "experience_level",
        "required_skills",
        F.coalesce(F.size("required_skills"), F.lit(0)).cast("int").alias("skill_count"),
        F.coalesce(F.col("job_description"), F.lit("")).alias("job_description"),
        dates.parse_iso_date(F.col("posting_date")).alias("posting_date"),
        dates.parse_iso_date(F.col("valid_through")).alias("valid_through"),
        dates.parse_timestamp(F.col("scraped_at")).alias("scraped_at"),
    )
    return out.withColumn(
        "salary_avg_usd_annual",
        salary.midpoint(F.col("salary_min_usd_annual"), F.col("salary_max_usd_annual")),
    )


def clean_records(raw: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """First record per job_url, normalised, with its ``batch`` and ``position``."""
    first = first_rows(raw, ["job_url"], ["batch", "position"])
    return normalise(first, fx_rates).select("batch", "position", *CLEAN_COLUMNS)


def clean_postings(raw: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """The clean posting table: one row per job_url."""
    return clean_records(raw, fx_rates).select(*CLEAN_COLUMNS)


def posting_countries_long(clean: DataFrame) -> DataFrame:
    """One row per listed country item (trimmed, empty items kept) with its 1-based ordinal."""
    has_country = F.col("country").isNotNull() & (F.col("country") != "")
    return clean.filter(has_country).select(
        "job_url", F.posexplode(_country_items(F.col("country"))).alias("_pos", "_item")
    ).select(
        "job_url",
        (F.col("_pos") + 1).cast("int").alias("ordinal"),
        text.trim_ws(F.col("_item")).alias("country"),
    )


def posting_skills_long(clean: DataFrame) -> DataFrame:
    """One row per listed skill with its 1-based ordinal."""
    return clean.filter(F.col("required_skills").isNotNull()).select(
        "job_url", F.posexplode("required_skills").alias("_pos", "skill")
    ).select("job_url", (F.col("_pos") + 1).cast("int").alias("ordinal"), "skill")


def cleaning_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Counts of what cleaning kept, in one aggregate over both inputs."""
    tagged = raw.select(
        F.lit(True).alias("_raw"),
        F.lit(None).cast("double").alias("salary_min_usd_annual"),
        F.lit(0).alias("country_count"),
        F.lit(0).alias("skill_count"),
    ).unionByName(
        clean.select(
            F.lit(False).alias("_raw"), "salary_min_usd_annual", "country_count", "skill_count"
        )
    )
    is_clean = ~F.col("_raw")
    return tagged.agg(
        F.count_if(F.col("_raw")).alias("raw_rows"),
        F.count_if(is_clean).alias("clean_rows"),
        F.count_if(is_clean & F.col("salary_min_usd_annual").isNotNull()).alias("with_salary"),
        F.count_if(is_clean & (F.col("country_count") > 1)).alias("multi_country"),
        F.coalesce(F.sum(F.when(is_clean, F.col("country_count"))), F.lit(0)).cast("long").alias("country_rows"),
        F.coalesce(F.sum(F.when(is_clean, F.col("skill_count"))), F.lit(0)).cast("long").alias("skill_rows"),
    )


def currency_rates_in_use(clean: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Every quoted currency with the rate pricing uses (null when it cannot be priced)."""
    quoted = (
        clean.filter(F.col("salary_currency").isNotNull())
        .groupBy(F.col("salary_currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return quoted.join(F.broadcast(pricing_rates(fx_rates)), "currency", "left").select(
        "currency", "units_per_usd", "postings"
    )
