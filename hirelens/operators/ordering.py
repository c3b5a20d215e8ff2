"""Order-dependent operators: first record per key and dense ids in a global order.

None of them sorts the whole table in one partition.

* :func:`first_per_key` is an aggregate of ``min(struct(order, rest))``, so each
  task combines its rows map-side before the shuffle and a hot key costs one
  partial row per task, not one task holding all of the key's rows. It sorts what it is
  given, so it suits narrow rows.
* :func:`first_rows` does the same for wide rows: it finds the winners on keys and order
  alone and picks their rows by place, so that long texts are neither shuffled nor sorted.
* :func:`dense_ids` numbers rows 1..n in a global order. Rows are cut into range
  buckets of at most ``bucket_rows`` consecutive minor-key values inside one major
  key; each bucket is numbered by its own window, and per-bucket offsets come from a
  running sum over the bucket counts, a table with one row per bucket.
* :func:`place_ids` gives the same ids to wide rows without shuffling them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ties by the other columns)."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)]).select(
        *df.columns
    )


def _block(minor: str) -> tuple[Column, Column]:
    """The block of 64 consecutive values that ``minor`` lies in, and its place there from 0."""
    return F.shiftright(minor, 6), F.col(minor).bitwiseAND(63).cast("int")


def _bits(place: Column) -> Column:
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place))


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """As :func:`first_per_key`, for rows with long texts, which stay where they are.

    ``order`` ends in an integral column that numbers the rows of a batch. The winners' places
    go to every task as bits; only rows that share their place with others are shuffled.
    """
    *major, minor = order
    first = first_per_key(df.select(*keys, *order), keys, order)
    shared = df.groupBy(*order).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    block, place = _block(minor)
    held = first.select(*order, F.lit(False).alias("_many")).unionByName(shared.select(*order, F.lit(True).alias("_many")))
    bits = held.groupBy(*[F.col(c).alias(f"_{c}") for c in major], block.alias("_block")).agg(
        _bits(F.when(~F.col("_many"), place)).alias("_first"), _bits(F.when(F.col("_many"), place)).alias("_shared")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in major] + [block.eqNullSafe(F.col("_block"))]
    marked = df.join(F.broadcast(bits), same)
    is_set = {c: F.getbit(F.coalesce(c, F.lit(0)), place) == 1 for c in ("_first", "_shared")}
    crowded = F.coalesce(is_set["_shared"], F.lit(True))  # a row without a number has no bit
    alone = marked.filter(~crowded & is_set["_first"]).select(*df.columns)
    return alone.unionByName(_first_of_crowded(marked.filter(crowded).select(*df.columns), first, keys, order))


def _first_of_crowded(rows: DataFrame, first: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    winners = first.withColumnsRenamed({c: f"_first_{c}" for c in (*keys, *order)})
    same = [F.col(c).eqNullSafe(F.col(f"_first_{c}")) for c in (*keys, *order)]
    return first_per_key(rows.join(winners, same, "left_semi"), keys, order)


def place_ids(df: DataFrame, major: str, minor: str, id_col: str = "id", start: Column | int = 1) -> DataFrame:
    """As :func:`dense_ids`, for rows with long texts, which stay where they are.

    ``minor`` numbers the rows of a batch, so most values occur, each once. Counts and bits of
    its blocks go to every task; only rows of blocks with repeated values are shuffled.
    """
    block, place = _block(minor)
    counts = df.groupBy(F.col(major).alias("_major"), block.alias("_block")).agg(F.count(F.lit(1)).alias("_n"), _bits(place).alias("_bits"))
    counts = counts.filter("_major is not null and _block is not null").withColumn("_group", F.shiftright("_block", 14))
    groups = counts.groupBy("_major", "_group").agg(F.sum("_n").alias("_sum"))
    before = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = groups.select("_major", "_group", before("_sum", Window.orderBy("_major", "_group")).alias("_base"))
    inside = before("_n", Window.partitionBy("_major", "_group").orderBy("_block"))
    blocks = counts.withColumn("_inside", inside).join(groups, ["_major", "_group"])
    blocks = blocks.select("_major", "_block", "_n", "_bits", (F.col("_base") + F.col("_inside")).alias("_offset"))
    marked = df.join(F.broadcast(blocks), (F.col(major) == F.col("_major")) & (block == F.col("_block")))
    lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), place))
    alone = F.col("_n") == F.bit_count("_bits")
    by_bits = F.bit_count(F.col("_bits").bitwiseAND(lower))
    by_sort = F.row_number().over(Window.partitionBy("_major", "_block").orderBy(minor)) - 1
    first = (start if isinstance(start, Column) else F.lit(start)) + F.col("_offset")
    numbered = [marked.filter(which).withColumn(id_col, (first + rank).cast("long")) for which, rank in ((alone, by_bits), (~alone, by_sort))]
    return numbered[0].unionByName(numbered[1]).select(*df.columns, id_col)


def dense_ids(
    df: DataFrame,
    major: str,
    minor: str,
    tiebreak: Sequence[str] = (),
    id_col: str = "id",
    start: Column | int = 1,
    bucket_rows: int = 1 << 20,
) -> DataFrame:
    """Add ``id_col`` numbering rows densely from ``start`` by (major, minor, *tiebreak).

    ``minor`` must be integral. Rows sharing (major, minor, *tiebreak) get distinct
    ids in an arbitrary order, so callers pass an order that is unique.
    """
    start_col = start if isinstance(start, Column) else F.lit(start)
    bucket = F.floor(F.col(minor) / F.lit(bucket_rows))
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy(major, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy(major, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    ranked = keyed.withColumn(
        "_rank",
        F.row_number().over(Window.partitionBy(major, "_bucket").orderBy(minor, *tiebreak)),
    )
    return (
        ranked.join(offsets, [major, "_bucket"])
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_rank") - 1).cast("long"))
        .drop("_bucket", "_offset", "_rank")
    )
