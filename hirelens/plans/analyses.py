"""Market analyses: concentration, premiums, seniority pay, outliers, reposts and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.fuzzy import near_duplicate_edges, near_duplicate_pairs
from hirelens.operators.graph import connected_components
from hirelens.operators.quantiles import exact_quantiles
from hirelens.plans.dashboard import SALARY, level_table
from hirelens.plans.views import job_count, jobs_enriched, skill_cooccurrence
from hirelens.plans.warehouse import Warehouse


def skill_matrix(wh: Warehouse) -> DataFrame:
    """Co-occurrence as a symmetric matrix in long form (both orientations, no diagonal)."""
    pairs = skill_cooccurrence(wh)
    return pairs.select(F.col("skill_a").alias("row_skill"), F.col("skill_b").alias("col_skill"), "co_occurrences").unionByName(
        pairs.select(F.col("skill_b").alias("row_skill"), F.col("skill_a").alias("col_skill"), "co_occurrences")
    )


def country_profile(wh: Warehouse) -> DataFrame:
    per = (
        wh.job_locations.join(wh.jobs.select("job_id", SALARY), "job_id")
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg(SALARY).alias("avg_salary"), F.count(SALARY).alias("n_salaried"))
    )
    return per.join(wh.locations, "location_id").select("country_name", "postings", "avg_salary", "n_salaried")


def multi_country_share(wh: Warehouse) -> DataFrame:
    per_job = wh.job_locations.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"))
    multi = per_job.select(F.count_if(F.col("n") >= 2)).scalar()
    return wh.jobs.agg(F.count(F.lit(1)).alias("jobs")).select(
        "jobs", multi.alias("multi_country_jobs"), F.try_divide(multi.cast("double"), F.col("jobs")).alias("share")
    )


def company_profile(wh: Warehouse) -> DataFrame:
    """Per employer: postings, mean salary, distinct countries and most requested skill.

    Each bridge is aggregated on its own, so a job counts once per measure however
    many skills and countries it lists.
    """
    jobs = wh.jobs.filter(F.col("company_id").isNotNull()).select("job_id", "company_id", SALARY)
    base = jobs.groupBy("company_id").agg(F.count(F.lit(1)).alias("postings"), F.avg(SALARY).alias("avg_salary"))
    countries = (
        wh.job_locations.join(jobs.select("job_id", "company_id"), "job_id")
        .groupBy("company_id")
        .agg(F.count_distinct("location_id").alias("n_countries"))
    )
    skill_n = (
        wh.job_skills.join(jobs.select("job_id", "company_id"), "job_id")
        .groupBy("company_id", "skill_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(wh.skills, "skill_id")
    )
    top = skill_n.groupBy("company_id").agg(
        F.min(F.struct((-F.col("_n")).alias("k"), F.col("skill_name").alias("v")))["v"].alias("top_skill")
    )
    return (
        base.join(countries, "company_id", "left")
        .join(top, "company_id", "left")
        .join(wh.companies, "company_id")
        .select("company_name", "postings", "avg_salary", F.coalesce(F.col("n_countries"), F.lit(0)).alias("n_countries"), "top_skill")
    )


def skill_premium(wh: Warehouse, min_n: int = 3) -> DataFrame:
    salaried = wh.jobs.filter(F.col(SALARY).isNotNull()).select("job_id", SALARY)
    overall = salaried.select(F.avg(SALARY)).scalar()
    per = (
        wh.job_skills.join(salaried, "job_id")
        .groupBy("skill_id")
        .agg(F.avg(SALARY).alias("avg_salary"), F.count(F.lit(1)).alias("n_salaried"))
        .filter(F.col("n_salaried") >= min_n)
    )
    return per.join(wh.skills, "skill_id").select(
        F.col("skill_name").alias("skill"), "avg_salary", "n_salaried", (F.try_divide(F.col("avg_salary"), overall) - 1).alias("premium")
    )


def employer_concentration(wh: Warehouse, k: int = 10) -> DataFrame:
    counts = wh.jobs.filter(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("n")).join(
        wh.companies.select("company_id", "company_name"), "company_id"
    )
    topk = counts.orderBy(F.desc("n"), "company_name").limit(k).select(F.sum("n")).scalar()
    stats = counts.agg(F.count(F.lit(1)).alias("companies"), F.sum("n").alias("_with"))
    return wh.jobs.agg(F.count(F.lit(1)).alias("jobs")).select(
        "jobs",
        stats.select("companies").scalar().alias("companies"),
        F.try_divide(stats.select("_with").scalar().cast("double"), stats.select("companies").scalar()).alias("postings_per_company"),
        F.coalesce(topk, F.lit(0)).cast("long").alias("topk_postings"),
        F.try_divide(F.coalesce(topk, F.lit(0)).cast("double"), F.col("jobs")).alias("topk_share"),
    )


def geo_concentration(wh: Warehouse, k: int = 5) -> DataFrame:
    """Country shares of postings and of mentions; countries are few, so ranking is a plain window."""
    counts = wh.job_locations.groupBy("location_id").agg(F.count(F.lit(1)).alias("postings")).join(wh.locations, "location_id")
    mentions = wh.job_locations.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(F.desc("postings"), "country_name")
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    topk = F.sum(F.when(F.col("rank") <= k, F.col("postings"))).over(Window.partitionBy())
    once = F.count_if(F.col("postings") == 1).over(Window.partitionBy())
    return ranked.select(
        "country_name",
        "postings",
        F.try_divide(F.col("postings").cast("double"), job_count(wh)).alias("share_of_postings"),
        F.try_divide(F.col("postings").cast("double"), mentions).alias("share_of_mentions"),
        "rank",
        F.try_divide(topk.cast("double"), mentions).alias("topk_share_of_mentions"),
        once.alias("seen_once"),
    )


def experience_curve(wh: Warehouse) -> DataFrame:
    """Per known level: share of postings, mean and exact median salary, gap and uplift over entry."""
    levels = level_table(wh.jobs.sparkSession)
    per = wh.jobs.groupBy("experience_level").agg(F.count(F.lit(1)).alias("postings"), F.avg(SALARY).alias("avg_salary"))
    med = exact_quantiles(wh.jobs, ["experience_level"], SALARY, [0.5]).select("experience_level", F.col("q0").alias("median_salary"))
    rows = per.join(levels, "experience_level").join(med, "experience_level", "left")
    entry = rows.filter(F.col("level_order") == 1).select(F.first("avg_salary")).scalar()
    return rows.select(
        "experience_level",
        "level_order",
        "postings",
        F.try_divide(F.col("postings").cast("double"), job_count(wh)).alias("share_of_postings"),
        "avg_salary",
        "median_salary",
        (F.col("avg_salary") - F.col("median_salary")).alias("gap"),
        (F.try_divide(F.col("avg_salary"), entry) - 1).alias("uplift_vs_entry"),
    ).orderBy("level_order")


def salary_outliers(wh: Warehouse, lo: float = 15000, hi: float = 300000) -> DataFrame:
    s = F.col(SALARY)
    return (
        wh.jobs.filter(s.isNotNull() & ((s < lo) | (s > hi)))
        .select("job_id", SALARY, F.when(s < lo, F.lit("low")).otherwise(F.lit("high")).alias("side"), "salary_period", "salary_currency")
    )


def _repost_keys(wh: Warehouse) -> DataFrame:
    """(job_id, _block, _company): reposts share title (any case) and salary range, and nearly the employer."""
    jobs = jobs_enriched(wh).filter(F.col(SALARY).isNotNull() & F.col("company_name").isNotNull())
    return jobs.select(
        "job_id",
        F.to_json(
            F.struct(
                F.lower("job_title").alias("t"),
                F.col("salary_min_usd_annual").alias("a"),
                F.col("salary_max_usd_annual").alias("b"),
            )
        ).alias("_block"),
        F.lower("company_name").alias("_company"),
    )


def repost_candidates(wh: Warehouse, max_distance: int = 2) -> DataFrame:
    """Pairs of jobs with the same title (any case) and salary range and nearly the same employer."""
    pairs = near_duplicate_pairs(_repost_keys(wh), "job_id", ["_block"], "_company", max_distance)
    return pairs.select(F.col("id_a").alias("job_id_a"), F.col("id_b").alias("job_id_b"), F.col("distance").cast("int"))


def repost_clusters(wh: Warehouse) -> DataFrame:
    """Connected groups of reposts: smallest job id of the component and its size."""
    edges = near_duplicate_edges(_repost_keys(wh), "job_id", ["_block"], "_company")
    comp = connected_components(edges, "id_a", "id_b")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("job_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def approx_salary_quantiles(wh: Warehouse, probs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per level from a mergeable sketch (rank error ~ n / accuracy)."""
    per = (
        wh.jobs.filter(F.col(SALARY).isNotNull())
        .groupBy("experience_level")
        .agg(F.percentile_approx(SALARY, list(probs), accuracy).alias("_q"), F.count(F.lit(1)).alias("n"))
    )
    return per.select(
        "experience_level",
        F.explode(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))).alias("z"),
        "n",
    ).select("experience_level", F.col("z.p").alias("p"), F.col("z.value").alias("value"), "n")


def approx_distinct_companies(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Exact postings and a HyperLogLog++ estimate of distinct employers per country."""
    named = wh.jobs.join(wh.companies.select("company_id", "company_name"), "company_id", "left").select("job_id", "company_name")
    per = (
        wh.job_locations.join(named, "job_id")
        .groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("postings"), F.approx_count_distinct("company_name", rsd).cast("double").alias("approx_companies"))
    )
    return per.join(wh.locations, "location_id").select("country_name", "postings", "approx_companies")


def repost_rate_by_company(wh: Warehouse) -> DataFrame:
    """Per employer: postings, postings that lie in a repost cluster, and their share."""
    clustered = repost_clusters(wh).select("job_id", F.lit(True).alias("_in"))
    return (
        wh.jobs.filter(F.col("company_id").isNotNull())
        .join(clustered, "job_id", "left")
        .groupBy("company_id")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.coalesce("_in", F.lit(False))).alias("reposted"))
        .join(wh.companies, "company_id")
        .select(
            "company_name",
            "postings",
            "reposted",
            F.try_divide(F.col("reposted").cast("double"), F.col("postings")).alias("repost_share"),
        )
    )
