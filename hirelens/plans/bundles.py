"""Skill bundles: every set of skills that enough postings ask for together, and what these postings pay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans.dashboard import SALARY
from hirelens.plans.warehouse import Warehouse
from hirelens.sources.store import work_root

SUMS = ("postings", "n_salaried", "total")


def skill_bundles(wh: Warehouse, min_share: float = 0.01, min_jobs: int = 3) -> DataFrame:
    """(bundle, size, postings, share, n_salaried, avg_salary) of all frequent sets of two or more skills.

    Jobs with the same skills are added up first. Bundles then grow by one skill at a time,
    in name order and only inside skill sets that hold them; a set of skills is frequent
    only if the bundle it extends is, so rare ones are dropped as soon as they appear.
    """
    work_root(wh.jobs.sparkSession)
    jobs = wh.jobs.count()
    named = wh.job_skills.join(wh.skills, "skill_id").groupBy("job_id").agg(F.array_sort(F.collect_set("skill_name")).alias("skills"))
    pay = [F.count(F.lit(1)).alias("postings"), F.count(SALARY).alias("n_salaried"), F.sum(SALARY).alias("total")]
    sets = named.join(wh.jobs.select("job_id", SALARY), "job_id").groupBy("skills").agg(*pay)
    grown = sets.select("skills", *SUMS, F.lit(0).alias("next"), F.array().cast("array<string>").alias("bundle"))
    found = []
    while True:
        places = F.sequence(F.col("next") + 1, F.size("skills"))
        longer = grown.filter(F.col("next") < F.size("skills")).withColumn("next", F.explode(places))
        longer = longer.withColumn("bundle", F.concat("bundle", F.array(F.element_at("skills", F.col("next"))))).checkpoint()
        counted = longer.groupBy("bundle").agg(*[F.sum(c).alias(c) for c in SUMS])
        counted = counted.filter((F.col("postings") >= min_jobs) & (F.col("postings") / F.lit(max(jobs, 1)) >= min_share)).checkpoint()
        found.append(counted)
        if counted.isEmpty():
            break
        grown = longer.join(counted.select("bundle"), "bundle", "left_semi")
    bundles = found[0]
    for more in found[1:]:
        bundles = bundles.unionByName(more)
    return bundles.filter(F.size("bundle") > 1).select(
        F.array_join("bundle", "; ").alias("bundle"),
        F.size("bundle").alias("size"),
        "postings",
        (F.col("postings") / F.lit(max(jobs, 1))).alias("share"),
        "n_salaried",
        F.try_divide("total", "n_salaried").alias("avg_salary"),
    )
