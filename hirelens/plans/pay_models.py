"""Pay explained by skills and seniority: ridge regression from sums that Spark gathers.

A job's features are its skills and its experience level. The sums that the regression
needs, one for each pair of features, are aggregated over all jobs; their number depends
on the vocabulary, not on the jobs, and only they reach the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hirelens.plans.dashboard import SALARY, job_skill_lists
from hirelens.plans.warehouse import Warehouse

PLAUSIBLE = (15000, 300000)
FOLDS = 5
SHRINK = 5.0  # for estimates: amounts seen on few jobs say little about others
BASE = "base"


def job_features(wh: Warehouse) -> DataFrame:
    """(job_id, salary, features): plausible salary or null; features are ``s:`` skills and the ``l:`` level."""
    skills = F.transform(F.coalesce("skills", F.array().cast("array<string>")), lambda s: F.concat(F.lit("s:"), s))
    level = F.array_compact(F.array(F.concat(F.lit("l:"), F.col("experience_level"))))
    salary = F.when(F.col(SALARY).between(*PLAUSIBLE), F.col(SALARY))
    return wh.jobs.join(job_skill_lists(wh), "job_id", "left").select(
        "job_id", salary.alias("salary"), F.concat(F.array(F.lit(BASE)), skills, level).alias("features")
    )


def _sums(sample: DataFrame, *keys: str) -> list[Row]:
    """Per pair of features that a job has together: the number of such jobs and the sum of their salaries."""
    one = sample.select(*keys, "salary", "features", F.explode("features").alias("a"))
    pairs = one.select(*keys, "salary", "a", F.explode("features").alias("b"))
    return pairs.groupBy(*keys, "a", "b").agg(F.count(F.lit(1)).alias("n"), F.sum("salary").alias("total")).collect()


def _amounts(sums: Iterable[Row], weight: float = 1.0) -> dict[str, float]:
    """Amounts that minimise squared errors plus ``weight`` times squared amounts (the base is free)."""
    sums = list(sums)
    names = sorted({r["a"] for r in sums})
    at = {name: i for i, name in enumerate(names)}
    square, target = np.zeros((len(names), len(names))), np.zeros(len(names))
    for r in sums:
        square[at[r["a"]], at[r["b"]]] += r["n"]
        if r["b"] == BASE:
            target[at[r["a"]]] += r["total"]
    penalty = np.array([weight * (n != BASE) for n in names])
    return dict(zip(names, np.linalg.solve(square + np.diag(penalty), target).tolist(), strict=True)) if names else {}


def adjusted_skill_premium(wh: Warehouse) -> DataFrame:
    """What each skill adds to yearly pay, the job's other skills and level being equal."""
    sums = _sums(job_features(wh).filter("salary is not null"))
    amounts = _amounts(sums)
    rows = [(r["a"][2:], r["n"], amounts[r["a"]]) for r in sums if r["a"] == r["b"] and r["a"].startswith("s:")]
    return wh.jobs.sparkSession.createDataFrame(rows, "skill_name string, n_salaried bigint, premium_usd double")


def salary_estimates(wh: Warehouse) -> DataFrame:
    """Each job's salary (null if unknown or implausible) and an estimate that never uses its own pay.

    Jobs are dealt into five folds by id, and each is estimated from the salaries of the
    other folds. Where these have none, the mean of all other salaries stands in.
    """
    jobs = job_features(wh).withColumn("fold", F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).cast("int"))
    known = jobs.filter("salary is not null")
    sums = _sums(known, "fold")
    models = {fold: _amounts((r for r in sums if r["fold"] != fold), SHRINK) for fold in range(FOLDS)}
    usual = {r["fold"]: r["total"] / r["n"] for r in sums if r["a"] == r["b"] == BASE}
    least = {fold: min((u for other, u in usual.items() if other != fold), default=0.0) / 10 for fold in range(FOLDS)}
    model = F.from_json(F.lit(json.dumps(models)), "map<string, map<string, double>>")[F.col("fold").cast("string")]
    parts = F.transform("features", lambda f: F.coalesce(F.try_element_at(model, f), F.lit(0.0)))
    modelled = F.when(F.size(model) > 0, F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.array(*map(F.lit, least.values()))[F.col("fold")]))
    n, total = known.agg(F.count("salary"), F.coalesce(F.sum("salary"), F.lit(0.0))).first()
    others = F.try_divide(F.lit(total) - F.coalesce("salary", F.lit(0.0)), F.lit(n) - F.col("salary").isNotNull().cast("int"))
    return jobs.select("job_id", "salary", F.coalesce(modelled, others).alias("estimate"))
