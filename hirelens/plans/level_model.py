"""Likely seniority of each posting, judged from other postings with like pay and title.

The share of each level among all tagged jobs is refined step by step, by the jobs of the
same pay band and then by those with the same title. How far a step moves the shares
depends on how much more often two of its jobs agree on the level than any two jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.plans.dashboard import SALARY
from hirelens.plans.warehouse import Warehouse
from hirelens.schemas import EXPERIENCE_LEVELS

LEVELS = EXPERIENCE_LEVELS[:-1]
FOLDS = 5
LEAST_AGREEMENT = 1e-4  # below it, a step leaves the shares nearly as they are


def _level_counts(tagged: DataFrame, key: str) -> DataFrame:
    """Per key, the jobs of each level; ``same`` and ``pairs`` count pairs of jobs outside each fold, alike and at all."""
    outside = [F.count_if(F.col("fold") != f).alias(f"n{f}") for f in range(FOLDS)]
    cells = tagged.groupBy(key, "experience_level").agg(F.count(F.lit(1)).alias("n"), *outside)
    of_level = [F.sum(F.when(F.col("experience_level") == level, F.col("n")).otherwise(0)) for level in LEVELS]
    ordered_pairs = lambda n: n * (n - 1.0)
    same = [F.sum(ordered_pairs(F.col(f"n{f}"))) for f in range(FOLDS)]
    pairs = [ordered_pairs(F.sum(f"n{f}")) for f in range(FOLDS)]
    return cells.groupBy(key).agg(F.array(*of_level).alias("counts"), F.array(*same).alias("same"), F.array(*pairs).alias("pairs"))


def _agreement(counts: DataFrame) -> list[float]:
    """For each fold, how often two jobs with the same key outside it have the same level."""
    sums = [F.sum(F.col(name)[f]) for name in ("same", "pairs") for f in range(FOLDS)]
    row = counts.agg(*sums).first()
    return [(row[f] or 0.0) / (row[FOLDS + f] or 1.0) for f in range(FOLDS)]


def experience_estimates(wh: Warehouse) -> DataFrame:
    """(job_id, experience_level, estimate): the most likely level of every job, never judged by its own.

    A job is taken out of all counts that judge it, and the weight of each step comes from
    jobs of other folds. Equal levels go to the more junior one. Without any other job that
    has a level, the estimate is null.
    """
    band = F.coalesce(F.floor(2 * F.log2(F.when(F.col(SALARY) > 0, F.col(SALARY)))), F.lit(-1))
    fold = F.pmod(F.xxhash64("job_id"), F.lit(FOLDS)).cast("int")
    jobs = wh.jobs.select("job_id", "experience_level", "job_title", F.lit(0).alias("any"), band.alias("pay_band"), fold.alias("fold"))
    tagged = jobs.filter(F.col("experience_level").isin(LEVELS))
    own = F.array(*[F.coalesce(F.col("experience_level") == level, F.lit(False)).cast("long") for level in LEVELS])
    judged = jobs.withColumn("shares", F.array(*[F.lit(0.0)] * len(LEVELS)))
    usual = None
    for key in ("any", "pay_band", "job_title"):
        counts = _level_counts(tagged, key)
        agreement = _agreement(counts)
        usual = usual or agreement
        gains = [max((a - u) / (1 - u), LEAST_AGREEMENT) if u < 1 else 1.0 for a, u in zip(agreement, usual, strict=True)]
        weight = F.array(*[F.lit(1 / gain - 1) for gain in gains])[F.col("fold")]
        found = counts.select(key, "counts")
        judged = judged.join(found if key == "job_title" else F.broadcast(found), key, "left")  # bands are few by their definition
        others = F.zip_with(F.coalesce("counts", F.array(*[F.lit(0).cast("long")] * len(LEVELS))), own, lambda n, mine: n - mine)
        scores = F.zip_with(others, "shares", lambda n, share: n + weight * share)
        judged = judged.withColumn("scores", scores).withColumn("total", F.aggregate("scores", F.lit(0.0), lambda a, b: a + b))
        judged = judged.withColumn("shares", F.transform("scores", lambda s: F.try_divide(s, F.col("total")))).drop("counts", "scores", "total")
    best = F.array_position("shares", F.array_max("shares")).cast("int")
    return judged.select("job_id", "experience_level", F.get(F.array(*map(F.lit, LEVELS)), best - 1).alias("estimate"))
