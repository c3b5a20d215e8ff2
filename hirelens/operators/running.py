"""What had happened up to a point: running totals and latest events for single points.

Points and events are cut into the ranges of a ``bucket`` column that grows with their
place. Inside each range a window adds up the events before each point; what came in
earlier ranges is carried over from a table with one row for each range. So no task sorts
all rows, and rows are never paired.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(
    points: DataFrame,
    events: DataFrame,
    at: str,
    bucket: str,
    keys: Sequence[str] = (),
    totals: Sequence[str] = (),
    latest: Sequence[str] = (),
    inclusive: bool = True,
) -> DataFrame:
    """``points`` with the sum of each ``totals`` column and the last values of the ``latest`` columns before them.

    Only events of the same ``keys`` count (null equals null). Events at the point itself
    count if ``inclusive``. Of events at one place, the greatest ``latest`` values win. A
    point without earlier events has totals of 0 and null latest values.
    """
    place = [*keys, bucket, at]
    newest = F.when(F.col(latest[0]).isNotNull(), F.struct(at, *latest)) if latest else F.lit(None).cast("int")
    sums = [F.sum(c).alias(c) for c in totals]
    grouped = events.groupBy(*place).agg(*sums, F.max(newest).alias("_newest"))
    asked = points.select(*place).distinct()

    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    ranges = grouped.drop(at).unionByName(asked.drop(at), allowMissingColumns=True)
    ranges = ranges.groupBy(*keys, bucket).agg(*sums, F.max("_newest").alias("_newest"))
    carried = ranges.select(
        *[F.col(c).alias(f"_{c}") for c in (*keys, bucket)],
        *[F.sum(c).over(before).alias(f"_before_{c}") for c in totals],
        F.max("_newest").over(before).alias("_carried"),
    )

    inside = Window.partitionBy(*keys, bucket).orderBy(at, "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = grouped.withColumn("_side", F.lit(0 if inclusive else 2)).unionByName(asked.withColumn("_side", F.lit(1)), allowMissingColumns=True)
    both = both.select(*place, "_side", *[F.sum(c).over(inside).alias(c) for c in totals], F.max("_newest").over(inside).alias("_newest"))
    found = both.filter("_side = 1").join(carried, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*keys, bucket)], "left")
    answers = found.select(
        *[F.col(c).alias(f"_{c}") for c in (*keys, at)],
        *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_before_{c}", F.lit(0))).alias(c) for c in totals],
        *[F.coalesce("_newest", "_carried")[c].alias(f"latest_{c}") for c in ((at, *latest) if latest else ())],
    )
    joined = points.join(answers, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*keys, at)], "left")
    return joined.drop(*[f"_{c}" for c in (*keys, at)])
