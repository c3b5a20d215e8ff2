"""Dashboard data sets and exploratory statistics over the warehouse.

Rounding here is half to even (:func:`hirelens.functions.numeric.round_half_even`), and null group keys are dropped from
frequency rankings. Ties in every ranking go to the smaller name. Most-frequent
values are found by counting per value (a distributed aggregate) and then taking
the minimum of (-count, name), never by holding all values of a column in one
buffer. Medians and quartiles use :mod:`hirelens.operators.quantiles`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.numeric import round_half_even

from hirelens.operators.quantiles import exact_quantiles, exact_quantiles_global
from hirelens.plans.views import job_count, jobs_enriched
from hirelens.plans.warehouse import Warehouse
from hirelens.schemas import EXPERIENCE_LEVELS

SALARY = "salary_avg_usd_annual"


def level_table(spark) -> DataFrame:
    """The five experience levels with their seniority order 1..5."""
    return spark.createDataFrame(
        [(name, i + 1) for i, name in enumerate(EXPERIENCE_LEVELS)], "experience_level string, level_order int"
    )


def most_frequent(counts: DataFrame, value: str, n: str = "n") -> Column:
    """Scalar subquery: the value with the highest count, ties to the smallest value."""
    return counts.select(F.min(F.struct((-F.col(n)).alias("k"), F.col(value).alias("v")))["v"]).scalar()


def ranked(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank (all rows when k is None)."""
    limited = df.orderBy(*order)
    if k is not None:
        limited = limited.limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def summary_kpis(wh: Warehouse) -> DataFrame:
    """The dashboard's headline numbers in one row."""
    jobs = wh.jobs
    names = jobs.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).join(
        wh.companies, "company_id"
    )
    skill_counts = wh.job_skills.groupBy("skill_id").agg(F.count(F.lit(1)).alias("n")).join(wh.skills, "skill_id")
    country_counts = wh.job_locations.groupBy("location_id").agg(F.count(F.lit(1)).alias("n")).join(
        wh.locations, "location_id"
    )
    median = exact_quantiles_global(jobs, SALARY, [0.5]).select("q0").scalar()
    total = F.count(F.lit(1))
    return jobs.agg(
        total.alias("total_jobs"),
        F.count_distinct("company_id").alias("total_companies"),
        F.avg(SALARY).alias("_avg"),
        F.count(SALARY).alias("_n_sal"),
        F.count_if(F.col("work_setup") == "Remote").alias("_remote"),
        F.count_if(F.col("work_setup") == "Hybrid").alias("hybrid_count"),
        F.min("posting_date").alias("date_range_start"),
        F.max("posting_date").alias("date_range_end"),
    ).select(
        "total_jobs",
        "total_companies",
        wh.job_locations.select(F.count_distinct("location_id")).scalar().alias("total_countries"),
        wh.job_skills.select(F.count_distinct("skill_id")).scalar().alias("total_skills_tracked"),
        round_half_even("_avg", 0).alias("avg_salary_usd"),
        round_half_even(median, 0).alias("median_salary_usd"),
        round_half_even(F.try_divide(F.col("_n_sal") * 100.0, F.col("total_jobs")), 1).alias("salary_coverage_pct"),
        round_half_even(F.try_divide(F.col("_remote") * 100.0, F.col("total_jobs")), 1).alias("remote_pct"),
        "hybrid_count",
        "date_range_start",
        "date_range_end",
        most_frequent(skill_counts, "skill_name").alias("top_skill"),
        most_frequent(names, "company_name").alias("top_company"),
        most_frequent(country_counts, "country_name").alias("top_country"),
    )


def skill_stats(wh: Warehouse) -> DataFrame:
    """Demand and pay for every skill with at least one job."""
    per_job = wh.job_skills.join(wh.jobs.select("job_id", SALARY), "job_id")
    stats = per_job.groupBy("skill_id").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg(SALARY).alias("_avg"),
        F.count(SALARY).alias("_n"),
    )
    return (
        stats.join(wh.skills, "skill_id")
        .select(
            F.col("skill_name").alias("skill"),
            "postings",
            round_half_even(F.try_divide(F.col("postings") * 100.0, job_count(wh)), 1).alias("pct"),
            round_half_even("_avg", 0).alias("avg_salary"),
            F.nullif(F.col("_n"), F.lit(0)).alias("n_salaried"),
        )
        .orderBy(F.desc("postings"), "skill")
    )


def company_pay(wh: Warehouse) -> DataFrame:
    """Per company id: postings, mean salary (unrounded) and salaried count (null when 0)."""
    return (
        wh.jobs.filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg(SALARY).alias("_avg"), F.count(SALARY).alias("_n"))
        .join(wh.companies.select("company_id", "company_name"), "company_id")
    )


def company_stats(wh: Warehouse, k: int = 30) -> DataFrame:
    """The k employers with the most postings, with their pay."""
    top = company_pay(wh).orderBy(F.desc("postings"), "company_name").limit(k)
    return top.select(
        F.col("company_name").alias("company"),
        "postings",
        round_half_even("_avg", 0).alias("avg_salary"),
        F.nullif(F.col("_n"), F.lit(0)).alias("n_salaried"),
    ).orderBy(F.desc("postings"), "company")


def top_job_titles(wh: Warehouse, k: int = 15) -> DataFrame:
    counts = wh.jobs.groupBy("job_title").agg(F.count(F.lit(1)).alias("postings"))
    return ranked(counts, [F.desc("postings"), F.asc("job_title")], k)


def distributions(wh: Warehouse) -> DataFrame:
    """(dimension, value, postings) for level, work setup and employment type; nulls dropped."""
    cols = ["experience_level", "work_setup", "employment_type"]
    long = wh.jobs.select(*cols).unpivot([], cols, "dimension", "value")
    return long.filter(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("postings")
    )


def experience_counts_ordered(wh: Warehouse) -> DataFrame:
    """The five levels in seniority order with their counts (null when none)."""
    counts = wh.jobs.groupBy("experience_level").agg(F.count(F.lit(1)).alias("postings"))
    return (
        level_table(wh.jobs.sparkSession)
        .join(counts, "experience_level", "left")
        .select("experience_level", "level_order", "postings")
        .orderBy("level_order")
    )


def salaried_experience_pay(wh: Warehouse) -> DataFrame:
    """Mean, min and max salary per known level, salaried jobs only, in seniority order."""
    stats = (
        wh.jobs.filter(F.col(SALARY).isNotNull())
        .groupBy("experience_level")
        .agg(
            F.avg(SALARY).alias("_avg"),
            F.min(SALARY).alias("_min"),
            F.max(SALARY).alias("_max"),
            F.count(F.lit(1)).alias("n_salaried"),
        )
    )
    return (
        stats.join(level_table(wh.jobs.sparkSession), "experience_level")
        .select(
            "experience_level",
            "level_order",
            round_half_even("_avg", 0).alias("avg_salary"),
            round_half_even("_min", 0).alias("min_salary"),
            round_half_even("_max", 0).alias("max_salary"),
            "n_salaried",
        )
        .orderBy("level_order")
    )


def skill_name_pairs(wh: Warehouse) -> DataFrame:
    """(skill_a, skill_b, co_occurrences) oriented by name (code point order)."""
    from hirelens.plans.views import skill_id_pairs

    names = wh.skills
    pairs = (
        skill_id_pairs(wh)
        .join(names.select(F.col("skill_id").alias("a"), F.col("skill_name").alias("na")), "a")
        .join(names.select(F.col("skill_id").alias("b"), F.col("skill_name").alias("nb")), "b")
    )
    return pairs.select(
        F.least("na", "nb").alias("skill_a"), F.greatest("na", "nb").alias("skill_b"), "co_occurrences"
    )


def top_skill_pairs(wh: Warehouse, k: int = 20) -> DataFrame:
    return ranked(skill_name_pairs(wh), [F.desc("co_occurrences"), F.asc("skill_a"), F.asc("skill_b")], k)


def salary_values(wh: Warehouse) -> DataFrame:
    """Every known salary as a whole number of dollars (half to even)."""
    return wh.jobs.filter(F.col(SALARY).isNotNull()).select(
        "job_id", round_half_even(SALARY, 0).cast("long").alias("salary_usd")
    )


def job_skill_lists(wh: Warehouse) -> DataFrame:
    """(job_id, skills): each job's skill names in skill_id order (bounded by the vocabulary)."""
    return (
        wh.job_skills.join(wh.skills, "skill_id")
        .groupBy("job_id")
        .agg(F.array_sort(F.collect_list(F.struct("skill_id", "skill_name"))).alias("_s"))
        .select("job_id", F.transform("_s", lambda s: s["skill_name"]).alias("skills"))
    )


def jobs_with_skills(wh: Warehouse) -> DataFrame:
    """Row-level listing with each job's skills ([] when none) and salaries to 2 places."""
    base = jobs_enriched(wh)
    return base.join(job_skill_lists(wh), "job_id", "left").select(
        "job_id",
        "job_title",
        "company_name",
        "primary_country",
        "employment_type",
        "work_setup",
        "experience_level",
        *[round_half_even(c, 2).alias(c) for c in ("salary_min_usd_annual", "salary_max_usd_annual", SALARY)],
        "posting_date",
        "job_url",
        F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"),
    )


def salary_histogram(wh: Warehouse, bins: int = 20) -> DataFrame:
    """Equal-width histogram of salary_values with every bin kept."""
    vals = salary_values(wh).select(F.col("salary_usd").cast("double").alias("v"))
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    width = F.when(hi - lo == 0, F.lit(1.0)).otherwise((hi - lo) / bins)
    counts = vals.select(F.least(F.floor((F.col("v") - lo) / width), F.lit(bins - 1)).cast("int").alias("bin")).groupBy(
        "bin"
    ).agg(F.count(F.lit(1)).alias("n"))
    spark = wh.jobs.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).filter(lo.isNotNull())
    lower = lo + F.col("bin") * width
    return grid.join(counts, "bin", "left").select(
        "bin",
        lower.alias("lower"),
        F.concat(F.lit("$"), F.round(lower / 1000.0, 0).cast("long").cast("string"), F.lit("K")).alias("label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    ).orderBy("bin")


def salary_describe(wh: Warehouse) -> DataFrame:
    """Count, coverage, mean, sample deviation, min, quartiles and max of salaries."""
    q = exact_quantiles_global(wh.jobs, SALARY, [0.25, 0.5, 0.75]).select(F.struct("q0", "q1", "q2")).scalar()
    stats = wh.jobs.agg(
        F.count(SALARY).alias("n"),
        F.count(F.lit(1)).alias("_jobs"),
        F.avg(SALARY).alias("_mean"),
        F.stddev_samp(SALARY).alias("_std"),
        F.min(SALARY).alias("_min"),
        F.max(SALARY).alias("_max"),
    )
    return stats.select(
        "n",
        round_half_even(F.try_divide(F.col("n") * 100.0, F.col("_jobs")), 1).alias("coverage_pct"),
        round_half_even("_mean", 0).alias("mean"),
        round_half_even("_std", 0).alias("std"),
        round_half_even("_min", 0).alias("min"),
        round_half_even(q["q0"], 0).alias("q25"),
        round_half_even(q["q1"], 0).alias("median"),
        round_half_even(q["q2"], 0).alias("q75"),
        round_half_even("_max", 0).alias("max"),
    )


def top_paying_skills(wh: Warehouse, min_n: int = 3) -> DataFrame:
    stats = skill_stats(wh).filter(F.col("n_salaried") >= min_n).select("skill", "avg_salary", "n_salaried")
    return ranked(stats, [F.desc("avg_salary"), F.asc("skill")], None)


def top_paying_companies(wh: Warehouse, min_n: int = 2, k: int = 15, pool: int | None = None) -> DataFrame:
    """Best-paying employers with at least ``min_n`` salaried jobs (optionally among the top ``pool``)."""
    pay = company_pay(wh)
    if pool is not None:
        pay = pay.orderBy(F.desc("postings"), "company_name").limit(pool)
    stats = pay.filter(F.col("_n") >= min_n).select(
        F.col("company_name").alias("company"), round_half_even("_avg", 0).alias("avg_salary"), F.col("_n").alias("n_salaried")
    )
    return ranked(stats, [F.desc("avg_salary"), F.asc("company")], k)


def salary_box_stats(wh: Warehouse) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of salaries per level."""
    null_level = "\u0000null"
    sal = wh.jobs.filter(F.col(SALARY).isNotNull()).select(
        F.coalesce("experience_level", F.lit(null_level)).alias("_lvl"), F.col(SALARY).alias("s")
    )
    q = exact_quantiles(sal, ["_lvl"], "s", [0.25, 0.5, 0.75]).select(
        "_lvl", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    inside = (F.col("s") >= F.col("q1") - 1.5 * F.col("iqr")) & (F.col("s") <= F.col("q3") + 1.5 * F.col("iqr"))
    whiskers = (
        sal.join(q.select("_lvl", "q1", "q3", "iqr"), "_lvl")
        .groupBy("_lvl")
        .agg(
            F.min(F.when(inside, F.col("s"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("s"))).alias("whisker_high"),
            F.count_if(~inside).alias("n_outliers"),
        )
    )
    return q.join(whiskers, "_lvl").select(
        F.nullif(F.col("_lvl"), F.lit(null_level)).alias("experience_level"),
        "n",
        "q1",
        "median",
        "q3",
        "iqr",
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def experience_salary_corr(wh: Warehouse) -> DataFrame:
    """Pearson r between seniority rank (1-4) and salary, over salaried jobs of known level."""
    ranks = level_table(wh.jobs.sparkSession).filter(F.col("level_order") <= 4)
    data = wh.jobs.filter(F.col(SALARY).isNotNull()).join(F.broadcast(ranks), "experience_level").select(
        F.col("level_order").cast("double").alias("x"), F.col(SALARY).alias("y")
    )
    return data.agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("r"),
    )


def skill_demand_vs_pay(wh: Warehouse) -> DataFrame:
    return skill_stats(wh).filter(F.col("avg_salary").isNotNull()).select("skill", "postings", "avg_salary")


def facet_values(wh: Warehouse) -> DataFrame:
    """Distinct non-empty levels and work setups offered as drop-down choices."""
    cols = ["experience_level", "work_setup"]
    long = wh.jobs.select(*cols).unpivot([], cols, "facet", "value")
    return long.filter(F.col("value").isNotNull() & (F.col("value") != "")).distinct()


def company_postings(wh: Warehouse, company: str = "Quorvex Staffing Group") -> DataFrame:
    """Drill-through: the postings of one employer (exact cleaned name)."""
    return jobs_with_skills(wh).filter(F.col("company_name") == F.lit(company)).select(
        "job_id", "job_title", SALARY, "primary_country", "skills", "posting_date", "job_url"
    )
