"""Pairs of records whose names lie within a small edit distance, inside equality blocks.

Records are first blocked on exact keys. Identical names in a block pair with
distance 0. Different names are compared only when they can be close: two strings
within edit distance k share a string obtained from each by deleting at most k
characters, so each distinct name emits its deletion variants and names meet
through an equi-join on (block, variant). Only blocks holding at least two distinct
names emit variants, and candidates are confirmed with ``levenshtein``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _drop_at(s: Column, i: Column, n: Column) -> Column:
    return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n))


def deletion_variants(s: Column, k: int) -> Column:
    """Distinct strings made from ``s`` by deleting at most ``k`` (0, 1 or 2) characters."""
    n = F.length(s)
    idx = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    out = F.array(s)
    if k >= 1:
        out = F.concat(out, F.transform(idx, lambda i: _drop_at(s, i, n)))
    if k >= 2:
        two = F.flatten(
            F.transform(
                idx,
                lambda i: F.transform(
                    F.filter(idx, lambda j: j > i),
                    lambda j: F.concat(
                        F.substring(s, F.lit(1), i - 1),
                        F.substring(s, i + 1, j - i - 1),
                        F.substring(s, j + 1, n),
                    ),
                ),
            )
        )
        out = F.concat(out, two)
    if k > 2:
        raise ValueError("deletion variants are built for k <= 2")
    return F.array_distinct(out)


def _close_names(recs: DataFrame, block: list[str], k: int) -> DataFrame:
    """(*block, _na, _nb, distance) for different names of a block within distance k, _na < _nb."""
    names = recs.select(*block, "_name").distinct()
    multi = names.groupBy(*block).agg(F.count(F.lit(1)).alias("_d")).filter(F.col("_d") > 1).drop("_d")
    variants = names.join(multi, block, "left_semi").select(
        *block, "_name", F.explode(deletion_variants(F.col("_name"), k)).alias("_var")
    )
    a = variants.select(*block, "_var", F.col("_name").alias("_na"))
    b = variants.select(*block, "_var", F.col("_name").alias("_nb"))
    return (
        a.join(b, [*block, "_var"])
        .filter(F.col("_na") < F.col("_nb"))
        .select(*block, "_na", "_nb")
        .distinct()
        .withColumn("distance", F.levenshtein("_na", "_nb", k))
        .filter((F.col("distance") >= 0) & (F.col("distance") <= k))
    )


def near_duplicate_pairs(
    df: DataFrame, id_col: str, block: Sequence[str], name: str, k: int = 2
) -> DataFrame:
    """(id_a, id_b, distance) with id_a < id_b, equal blocks and names within distance k."""
    block = list(block)
    recs = df.select(F.col(id_col).alias("_id"), *block, F.col(name).alias("_name"))
    ra = recs.select(*block, F.col("_name").alias("_na"), F.col("_id").alias("_ia"))
    rb = recs.select(*block, F.col("_name").alias("_nb"), F.col("_id").alias("_ib"))
    cross = _close_names(recs, block, k).join(ra, [*block, "_na"]).join(rb, [*block, "_nb"]).select(
        F.least("_ia", "_ib").alias("id_a"), F.greatest("_ia", "_ib").alias("id_b"), "distance"
    )
    same = (
        ra.join(rb.withColumnRenamed("_nb", "_na"), [*block, "_na"])
        .filter(F.col("_ia") < F.col("_ib"))
        .select(F.col("_ia").alias("id_a"), F.col("_ib").alias("id_b"), F.lit(0).alias("distance"))
    )
    return cross.unionByName(same)


def near_duplicate_edges(df: DataFrame, id_col: str, block: Sequence[str], name: str, k: int = 2) -> DataFrame:
    """(id_a, id_b) edges that connect what :func:`near_duplicate_pairs` connects, about one per record.

    Records of one name are linked to the smallest id among them, and close names by
    their smallest ids, so a name that repeats n times gives n - 1 edges.
    """
    block = list(block)
    recs = df.select(F.col(id_col).alias("_id"), *block, F.col(name).alias("_name"))
    least = recs.groupBy(*block, "_name").agg(F.min("_id").alias("_least"))
    stars = recs.join(least, [*block, "_name"]).filter(F.col("_id") != F.col("_least")).select(F.col("_least").alias("id_a"), F.col("_id").alias("id_b"))
    la, lb = (least.select(*block, F.col("_name").alias(n), F.col("_least").alias(i)) for n, i in (("_na", "id_a"), ("_nb", "id_b")))
    return _close_names(recs, block, k).join(la, [*block, "_na"]).join(lb, [*block, "_nb"]).select("id_a", "id_b").unionByName(stars)
