"""Exact grouped quantiles with linear interpolation, in two passes over the values.

The p-quantile of a group of n values sits at position h = p * (n - 1) of the sorted
values (0-based); with lo = floor(h) and hi = ceil(h) it is
``(hi - h) * v[lo] + (h - lo) * v[hi]``, the rule of Spark's ``percentile``.

The first pass brackets every wanted position with a ``percentile_approx`` sketch. The
second counts, for all probabilities at once, the distinct values inside each bracket,
with one summary row for the values below it and one for those above. A running count
over these few rows finds the exact values; no task holds a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())


def _brackets(probs: Sequence[float], accuracy: int) -> Column:
    """Low ends, then high ends, five times the sketch's rank error away from each probability."""
    delta = 5.0 / accuracy
    ends = [max(0.0, p - delta) for p in probs] + [min(1.0, p + delta) for p in probs]
    return F.percentile_approx("_v", ends, accuracy)


def _located(vals: DataFrame, keys: Sequence[str], probs: Sequence[float], n: Column, ends: Column, prefix: str) -> DataFrame:
    """One row per group with its exact quantiles, given its size and bracket ends."""
    v, k = F.col("_v"), len(probs)
    side = lambda i: F.when(v < ends[i], -1).when(v > ends[k + i], 1).otherwise(0)
    places = [F.struct(F.lit(i).alias("i"), side(i).alias("side"), F.when(side(i) == 0, v).alias("at")) for i in range(k)]
    counted = (
        vals.select(*keys, "_v", n.alias("n"), F.explode(F.array(*places)).alias("p"))
        .groupBy(*keys, "n", "p.i", "p.side", "p.at")
        .agg(F.count(F.lit(1)).alias("_c"), F.max("_v").alias("_max"), F.min("_v").alias("_min"))
        .withColumn("_v", F.when(F.col("side") < 0, F.col("_max")).otherwise(F.col("_min")))
    )
    upto = Window.partitionBy(*keys, "i").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    running = counted.withColumn("_upto", F.sum("_c").over(upto))
    h = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1) * (F.col("n") - 1)
    # v[r] is the first value whose running count exceeds r.
    found = running.withColumn("_h", h).groupBy(*keys, "n", "i", "_h").agg(
        F.min(F.when(F.col("_upto") > F.floor("_h"), F.col("_v"))).alias("_lo"),
        F.min(F.when(F.col("_upto") > F.ceil("_h"), F.col("_v"))).alias("_hi"),
    )
    share = F.col("_h") - F.floor("_h")
    exact = F.when(share == 0, F.col("_lo")).otherwise((1 - share) * F.col("_lo") + share * F.col("_hi"))
    columns = [F.max(F.when(F.col("i") == i, exact)).alias(f"{prefix}{i}") for i in range(k)]
    return found.groupBy(*keys, "n").agg(*columns)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], prefix: str = "q", accuracy: int = 100_000
) -> DataFrame:
    """Per group: ``n`` (non-null values) and one column ``{prefix}{i}`` per probability.

    Groups without non-null values are absent; null keys are groups like any other.
    """
    keys = list(keys)
    vals = _values(df, keys, value)
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), _brackets(probs, accuracy).alias("_ends"))
    right = stats.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_n", "_ends")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    return _located(vals.join(right, same), keys, probs, F.col("_n"), F.col("_ends"), prefix)


def exact_quantiles_global(df: DataFrame, value: str, probs: Sequence[float], prefix: str = "q", accuracy: int = 100_000) -> DataFrame:
    """Exact quantiles over the whole column; one row, or no row when there are no values.

    The sketch's one row of bracket ends is read before the second pass is planned.
    """
    vals = _values(df, [], value)
    n, ends = vals.agg(F.count(F.lit(1)), _brackets(probs, accuracy)).first()
    ends = F.array(*map(F.lit, ends or [0.0] * (2 * len(probs))))
    return _located(vals, [], probs, F.lit(n), ends, prefix)
