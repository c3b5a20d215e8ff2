"""Reproducible shuffles: a keyed permutation of row numbers decides shard and slot.

A Feistel network permutes the numbers below a power of two; walking its cycles until
the value falls below the row count gives a permutation of exactly the row numbers. No
table of positions is stored: shard and slot follow from a row's number, and the row's
number from its shard and slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.words import mixed

ROUNDS = 6
NUMBERING_BUCKETS = 1024
ROW_OVERHEAD = 16


def permute(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Where each number below ``n`` goes in the shuffled order (or, inverted, came from)."""
    half = max(1, -(-max(n - 1, 1).bit_length() // 2))
    low = np.uint64((1 << half) - 1)
    shift = np.uint64(half)
    order = range(ROUNDS)[::-1] if inverse else range(ROUNDS)

    def network(v: np.ndarray) -> np.ndarray:
        left, right = v >> shift, v & low
        for k in order:
            if inverse:
                left, right = right ^ (mixed(left, seed * ROUNDS + k + 1) & low), left
            else:
                left, right = right, left ^ (mixed(right, seed * ROUNDS + k + 1) & low)
        return left << shift | right

    out = network(numbers.astype(np.uint64))
    while (outside := out >= n).any():  # under four steps on average, whatever n is
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def locate(number: int, n: int, shards: int, seed: int) -> tuple[int, int]:
    """(shard, slot) of a row number."""
    at = int(permute(np.array([number]), n, seed)[0])
    return at % shards, at // shards


def row_at(shard: int, slot: int, n: int, shards: int, seed: int) -> int:
    """The row number at a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def numbered(rows: DataFrame, order: list[str], name: str) -> tuple[DataFrame, int]:
    """Number rows from 0 without gaps, and count them.

    Rows are numbered inside hash buckets of the first ``order`` column, by all of them;
    a bucket's numbers start after those of the buckets before it. The driver sees one
    count for each of the fixed number of buckets. A first column that repeats for very
    many rows would fill one bucket; ids do not.
    """
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64(order[0]), F.lit(NUMBERING_BUCKETS))
    counts = sorted((r["b"], r["count"]) for r in rows.groupBy(bucket.alias("b")).count().collect())
    starts = np.concatenate([[0], np.cumsum([c for _, c in counts], dtype=np.int64)]).tolist()
    before = spark.createDataFrame([(b, s) for (b, _), s in zip(counts, starts, strict=False)], "_bucket long, _start long")
    within = Window.partitionBy("_bucket").orderBy(*order)
    out = rows.withColumn("_bucket", bucket).withColumn("_row", F.row_number().over(within) - 1)
    out = out.join(F.broadcast(before), "_bucket").withColumn(name, F.col("_start") + F.col("_row"))
    return out.drop("_bucket", "_row", "_start"), starts[-1]


def shard_documents(documents: DataFrame, shards: int = 40, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its ``shard`` and ``slot``; shard sizes differ by one row at most.

    Also ``size`` (UTF-8 bytes of the text and a fixed overhead), ``text_crc32`` and
    ``row_number``, from which :func:`locate` gives shard and slot again. Rows are
    numbered by id and checksum, so the result depends on the rows and the seed alone.
    Null texts count as empty; rows with null or repeated ids get places of their own.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed, n = numbered(rows, ["_id", "text_crc32"], "row_number")

    def shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = permute(batch.column("row_number").to_numpy(), n, seed)
            yield batch.append_column("shard", pa.array((at % shards).astype(np.int32))).append_column("slot", pa.array(at // shards))

    kind = placed.schema["_id"].dataType.simpleString()
    out = placed.select("_id", "size", "text_crc32", "row_number").mapInArrow(
        shuffle, f"_id {kind}, size long, text_crc32 long, row_number long, shard int, slot long"
    )
    return out.select(
        F.col("_id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )
