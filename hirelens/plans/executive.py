"""Reports for decision makers: clean job lists, filterable key figures, pay by country and new words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.operators.quantiles import exact_quantiles
from hirelens.plans.analyses import repost_clusters, salary_outliers
from hirelens.plans.dashboard import SALARY, job_skill_lists
from hirelens.plans.warehouse import Warehouse

CHOICES = ["country_name", "experience_level", "work_setup"]


def salary_by_country_level(wh: Warehouse) -> DataFrame:
    """Mean and exact median salary per eligible country and experience level."""
    keys = ["country_name", "experience_level"]
    jobs = wh.job_locations.join(wh.locations, "location_id").join(wh.jobs.select("job_id", "experience_level", SALARY), "job_id")
    stats = jobs.groupBy(*keys).agg(F.count(F.lit(1)).alias("postings"), F.count(SALARY).alias("n_salaried"), F.avg(SALARY).alias("avg_salary"))
    median = exact_quantiles(jobs, keys, SALARY, [0.5]).select(*keys, F.col("q0").alias("median_salary"))
    return stats.join(median, keys, "left").select(*keys, "postings", "n_salaried", "avg_salary", "median_salary")


def _clustered(wh: Warehouse) -> DataFrame:
    return wh.jobs.join(repost_clusters(wh), "job_id", "left")


def deduplicated_jobs(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(jobs, removed): one posting of each group of reposts, and the others with the job kept for them.

    A salary outside the plausible range is marked in ``salary_check`` and taken out.
    """
    jobs = _clustered(wh)
    kept = F.col("cluster_id").isNull() | (F.col("cluster_id") == F.col("job_id"))
    checks = salary_outliers(wh).select("job_id", F.col("side").alias("salary_check"))
    listed = jobs.filter(kept).join(checks, "job_id", "left").select(
        *["job_id", "job_url", "job_title", "company_id", "primary_location_id", "employment_type", "work_setup", "experience_level", "posting_date"],
        F.when(F.col("salary_check").isNull(), F.col(SALARY)).alias(SALARY),
        "salary_check",
        F.coalesce(F.col("cluster_size") - 1, F.lit(0)).cast("long").alias("reposts"),
    )
    return listed, jobs.filter(~kept).select("job_id", "job_url", F.col("cluster_id").alias("kept_job_id"))


def _choices(wh: Warehouse) -> DataFrame:
    """Each job once for every combination of filter choices that it matches; null is an open filter."""
    countries = wh.job_locations.join(wh.locations, "location_id").groupBy("job_id").agg(F.collect_set("country_name").alias("countries"))
    opened = lambda value: F.explode(F.array_distinct(F.array(F.lit(None).cast("string"), value)))
    listed = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("countries", F.array().cast("array<string>")))
    jobs = wh.jobs.select("job_id", "company_id", "posting_date", SALARY, F.col("experience_level").alias("_level"), F.col("work_setup").alias("_setup"))
    jobs = jobs.join(countries, "job_id", "left").join(job_skill_lists(wh), "job_id", "left")
    out = jobs.withColumn("country_name", F.explode(listed)).withColumn("experience_level", opened(F.col("_level")))
    return out.withColumn("work_setup", opened(F.col("_setup"))).select(*CHOICES, "job_id", "company_id", "posting_date", SALARY, "_setup", "skills")


def executive_dashboard(wh: Warehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(key figures, postings per skill, postings per month) for every combination of filter choices."""
    rows = _choices(wh)
    n = F.count(F.lit(1))
    skills = rows.select(*CHOICES, F.explode("skills").alias("skill_name")).groupBy(*CHOICES, "skill_name").agg(n.alias("postings"))
    months = rows.filter("posting_date is not null").groupBy(*CHOICES, F.date_format("posting_date", "yyyy-MM").alias("posting_month")).agg(n.alias("postings"))
    figures = rows.groupBy(*CHOICES).agg(
        n.alias("jobs"),
        F.count_distinct("company_id").alias("companies"),
        F.count(SALARY).alias("n_salaried"),
        F.avg(SALARY).alias("avg_salary"),
        F.avg((F.col("_setup") == "Remote").cast("double")).alias("remote_share"),
    )
    median = exact_quantiles(rows, CHOICES, SALARY, [0.5]).select(*CHOICES, F.col("q0").alias("median_salary"))
    top = skills.groupBy(*CHOICES).agg(F.min(F.struct((-F.col("postings")).alias("n"), "skill_name"))["skill_name"].alias("top_skill"))
    figures = _join_choices(_join_choices(figures, median), top)
    return figures.select(*CHOICES, "jobs", "companies", "n_salaried", "avg_salary", "median_salary", "remote_share", "top_skill"), skills, months


def _join_choices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on the choices, an open one matching an open one."""
    renamed = right.withColumnsRenamed({c: f"_{c}_r" for c in CHOICES})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}_r")) for c in CHOICES]
    return left.join(renamed, same, "left").drop(*[f"_{c}_r" for c in CHOICES])


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case: runs of letters, digits, + and # with a letter."""
    runs = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}+#]+"), F.lit(0))
    return F.array_distinct(F.transform(F.filter(runs, lambda w: w.rlike(r"\p{L}")), F.lower))


def emerging_words(wh: Warehouse, terms: DataFrame, days: int = 90) -> DataFrame:
    """Words outside the vocabulary, by how much more of the recent postings use them than of earlier ones."""
    dated = wh.jobs.filter("posting_date is not null")
    latest = dated.select(F.max("posting_date")).scalar()
    recent = F.col("posting_date") > F.date_sub(latest, days)
    text = F.concat("job_title", F.lit(" "), F.coalesce("job_description", F.lit("")))
    known = terms.select(F.explode(_words(F.col("term"))).alias("word")).distinct()
    periods = dated.agg(F.count_if(recent).alias("recent"), F.count_if(~recent).alias("earlier"))
    counts = (
        dated.select(recent.alias("_recent"), F.explode(_words(text)).alias("word"))
        .groupBy("word")
        .agg(F.count_if("_recent").alias("recent_jobs"), F.count_if(~F.col("_recent")).alias("earlier_jobs"))
        .join(known, "word", "left_anti")
    )
    share = lambda period: F.try_divide(F.col(f"{period}_jobs").cast("double"), periods.select(period).scalar()).alias(f"{period}_share")
    out = counts.select("word", "recent_jobs", "earlier_jobs", share("recent"), share("earlier"))
    return out.withColumn("growth", F.col("recent_share") - F.col("earlier_share")).orderBy(F.desc_nulls_last("growth"), "word")
