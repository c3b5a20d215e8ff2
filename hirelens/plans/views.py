"""The eleven report views over the warehouse.

Each view is a function of the warehouse returning a DataFrame;
:func:`register_report_views` registers all of them as temporary views so that SQL
clients can query them by name. Rounding in views is half away from zero (SQL
``ROUND``), and null group keys are kept as their own group.

Aggregations run on ids first and attach names afterwards, so only the aggregated
rows meet the dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.dates import year_month
from hirelens.plans.warehouse import Warehouse


def job_count(wh: Warehouse):
    """The number of jobs as a scalar subquery column."""
    return wh.jobs.select(F.count(F.lit(1))).scalar()


def jobs_enriched(wh: Warehouse) -> DataFrame:
    """One wide row per job with employer name, primary country and posting month."""
    return (
        wh.jobs.join(wh.companies.select("company_id", "company_name"), "company_id", "left")
        .join(
            wh.locations.select(F.col("location_id").alias("primary_location_id"), F.col("country_name").alias("primary_country")),
            "primary_location_id",
            "left",
        )
        .select(
            "job_id",
            "job_title",
            "company_name",
            "primary_country",
            "city",
            "employment_type",
            "work_setup",
            "experience_level",
            "salary_min_usd_annual",
            "salary_max_usd_annual",
            "salary_avg_usd_annual",
            "salary_currency",
            "posting_date",
            "valid_through",
            year_month(F.col("posting_date")).alias("posting_month"),
            "job_url",
        )
    )


def skill_demand(wh: Warehouse) -> DataFrame:
    """Postings per skill and their share of all jobs, in percent to 1 place."""
    counts = wh.job_skills.groupBy("skill_id").agg(F.count(F.lit(1)).alias("postings"))
    return (
        counts.join(wh.skills, "skill_id")
        .select(
            "skill_name",
            "postings",
            F.round(F.try_divide(F.col("postings") * 100.0, job_count(wh)), 1).alias("pct_of_postings"),
        )
        .orderBy(F.desc("postings"), "skill_name")
    )


def top_companies(wh: Warehouse) -> DataFrame:
    """Every employer ranked by postings; jobs without a company drop out."""
    counts = wh.jobs.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("postings")
    )
    return counts.join(wh.companies, "company_id").select("company_name", "postings").orderBy(
        F.desc("postings"), "company_name"
    )


def country_demand(wh: Warehouse) -> DataFrame:
    """Postings per eligible country, counting every country a posting lists."""
    counts = wh.job_locations.groupBy("location_id").agg(F.count(F.lit(1)).alias("postings"))
    return counts.join(wh.locations, "location_id").select("country_name", "postings").orderBy(
        F.desc("postings"), "country_name"
    )


def salaried_skill_stats(wh: Warehouse) -> DataFrame:
    """Per skill id: mean, min, max and count of salaries of its salaried jobs."""
    salaried = wh.jobs.filter(F.col("salary_avg_usd_annual").isNotNull()).select(
        "job_id", F.col("salary_avg_usd_annual").alias("salary")
    )
    return (
        wh.job_skills.join(salaried, "job_id")
        .groupBy("skill_id")
        .agg(
            F.avg("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
            F.count(F.lit(1)).alias("n_salaried"),
        )
    )


def salary_by_skill(wh: Warehouse, min_n: int = 3) -> DataFrame:
    """Which skills pay the most, among skills with at least ``min_n`` salaried jobs."""
    stats = salaried_skill_stats(wh).filter(F.col("n_salaried") >= min_n)
    return (
        stats.join(wh.skills, "skill_id")
        .select(
            "skill_name",
            F.round("avg_salary", 0).alias("avg_salary_usd"),
            F.round("min_salary", 0).alias("min_salary_usd"),
            F.round("max_salary", 0).alias("max_salary_usd"),
            F.col("n_salaried").alias("n_salaried_postings"),
        )
        .orderBy(F.desc("avg_salary_usd"), "skill_name")
    )


def salary_by_experience(wh: Warehouse) -> DataFrame:
    """Mean salary and coverage per level, keeping levels without any salary."""
    return (
        wh.jobs.groupBy("experience_level")
        .agg(
            F.round(F.avg("salary_avg_usd_annual"), 0).alias("avg_salary_usd"),
            F.count("salary_avg_usd_annual").alias("n_salaried_postings"),
            F.count(F.lit(1)).alias("n_total_postings"),
        )
        .orderBy(F.desc_nulls_last("avg_salary_usd"), "experience_level")
    )


def _distribution(wh: Warehouse, col: str) -> DataFrame:
    return wh.jobs.groupBy(col).agg(F.count(F.lit(1)).alias("postings")).orderBy(F.desc("postings"), F.asc_nulls_first(col))


def experience_distribution(wh: Warehouse) -> DataFrame:
    return _distribution(wh, "experience_level")


def work_setup_distribution(wh: Warehouse) -> DataFrame:
    return _distribution(wh, "work_setup")


def employment_type_distribution(wh: Warehouse) -> DataFrame:
    return _distribution(wh, "employment_type")


def monthly_trend(wh: Warehouse) -> DataFrame:
    """Postings per posting month (yyyy-MM), ascending; undated jobs are left out."""
    return (
        wh.jobs.filter(F.col("posting_date").isNotNull())
        .groupBy(year_month(F.col("posting_date")).alias("posting_month"))
        .agg(F.count(F.lit(1)).alias("postings"))
        .orderBy("posting_month")
    )


def skill_id_pairs(wh: Warehouse) -> DataFrame:
    """(skill_a_id, skill_b_id, co_occurrences) with skill_a_id < skill_b_id.

    Pairs come from a self join of the bridge on job_id; a job yields at most
    s * (s - 1) / 2 pairs for its s skills, which the vocabulary bounds.
    """
    a = wh.job_skills.select("job_id", F.col("skill_id").alias("a"))
    b = wh.job_skills.select("job_id", F.col("skill_id").alias("b"))
    return (
        a.join(b, "job_id")
        .filter(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("co_occurrences"))
    )


def skill_cooccurrence(wh: Warehouse) -> DataFrame:
    """Jobs per unordered skill pair, oriented by skill id."""
    names = wh.skills
    return (
        skill_id_pairs(wh)
        .join(names.select(F.col("skill_id").alias("a"), F.col("skill_name").alias("skill_a")), "a")
        .join(names.select(F.col("skill_id").alias("b"), F.col("skill_name").alias("skill_b")), "b")
        .select("skill_a", "skill_b", "co_occurrences")
        .orderBy(F.desc("co_occurrences"), "skill_a", "skill_b")
    )


REPORT_VIEWS = {
    "v_jobs_enriched": jobs_enriched,
    "v_skill_demand": skill_demand,
    "v_top_companies": top_companies,
    "v_country_demand": country_demand,
    "v_salary_by_skill": salary_by_skill,
    "v_salary_by_experience": salary_by_experience,
    "v_experience_distribution": experience_distribution,
    "v_work_setup_distribution": work_setup_distribution,
    "v_employment_type_distribution": employment_type_distribution,
    "v_monthly_trend": monthly_trend,
    "v_skill_cooccurrence": skill_cooccurrence,
}


def register_report_views(wh: Warehouse) -> DataFrame:
    """Register (or replace) the eleven views as temporary views and list them."""
    spark = wh.jobs.sparkSession
    for name, view in REPORT_VIEWS.items():
        view(wh).createOrReplaceTempView(name)
    listed = spark.sql("SHOW VIEWS LIKE 'v_*'").filter(F.col("isTemporary"))
    return listed.filter(F.col("viewName").isin(list(REPORT_VIEWS))).select(F.col("viewName").alias("view_name"))
