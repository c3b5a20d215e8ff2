"""Split a table by whether a key may occur in another one, without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIFT_BITS = 27


def sift(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may occur in ``keys``, and rows whose column surely does not.

    A bitmap of a fixed size decides, so that most rows without a partner skip a shuffle.
    With very many keys it lets more rows through, but it never holds one back.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << SIFT_BITS))
    part, bit = F.shiftright(place, 15), F.pmod(place, F.lit(1 << 15))
    bits = keys.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")).checkpoint()
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.getbit(byte, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))
    marked = rows.withColumn("_part", part).join(F.broadcast(bits), "_part", "left").withColumn("_held", held)
    return tuple(marked.filter(side).select(*rows.columns) for side in (F.col("_held"), ~F.col("_held")))
