"""Pack tokenised documents into fixed-length training sequences, nearly without gaps.

Best-fit decreasing runs on the histogram of piece lengths, never on the pieces: all
pieces of one length are placed in bulk into the open sequences with the least room
that still fits them, so planning takes a few steps per distinct length whatever the
number of documents. Each piece then finds its slot by its rank within its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.tokens import balanced, encoder, tokenizer_definition
from hirelens.sources.store import work_root

RANK_SALTS = 256


class Placement(NamedTuple):
    """Pieces of ``length`` with ranks from ``first_rank`` on, ``per_sequence`` to a sequence."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    offset: int


def plan_sequences(histogram: Iterable[tuple[int, int]], capacity: int) -> list[Placement]:
    """Best-fit decreasing over (length, count) pairs; lengths are 1 to ``capacity``.

    Open sequences are kept as runs of equally filled ones. A length takes the run with
    the least sufficient room first and opens new sequences only when none has room.
    At most three runs come from each placement, so the plan's size depends on
    ``capacity`` alone.
    """
    runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> (first sequence, how many)
    opened, plan = 0, []
    for length, count in sorted(histogram, reverse=True):
        rank = 0
        rooms = [r for r in runs if r >= length]
        heapq.heapify(rooms)
        while rank < count:
            while rooms and not runs.get(rooms[0]):
                runs.pop(heapq.heappop(rooms), None)
            room = rooms[0] if rooms else capacity
            fit = room // length
            needed = -(-(count - rank) // fit)
            if rooms:
                first, size = runs[room].pop()
            else:
                first, size = opened, needed
                opened += needed
            if size > needed:
                runs[room].append((first + needed, size - needed))
                size = needed
            placed = min(count - rank, size * fit)
            plan.append(Placement(length, rank, placed, fit, first, capacity - room))
            full, rest = divmod(placed, fit)
            if full and room - fit * length:
                runs[room - fit * length].append((first, full))
            if rest:
                runs[room - rest * length].append((first + full, 1))
            rank += placed
    return plan


def token_pieces(
    spark: SparkSession, documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str
) -> DataFrame:
    """(id, piece, start, length, ids_crc32): each document's ids and the end id, cut every ``capacity`` tokens."""
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, "text"):
            ids, starts = encoder(shared.value).encode(batch.column("text"))
            sizes = np.diff(starts) + 1
            all_ids = np.insert(ids, starts[1:], np.uint32(end_id)).astype("<u4", copy=False)
            first = starts[:-1] + np.arange(len(sizes))
            n = -(-sizes // capacity)
            row = np.repeat(np.arange(len(n)), n)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            begin = piece * capacity
            length = np.minimum(sizes[row] - begin, capacity)
            at, raw = first[row] + begin, memoryview(all_ids).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
            columns = [batch.column("id").take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, (begin, length)), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def assign_slots(spark: SparkSession, pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Rows are ranked within their length in salted groups, so one frequent length is
    spread over many tasks; what reaches the driver is one count for each length. The
    plan, a few rows for each length, is broadcast.
    """
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(RANK_SALTS)))
    counts = salted.groupBy("length", "_salt").count().checkpoint()
    histogram = [(r["length"], r["n"]) for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()]
    plan = spark.createDataFrame(
        plan_sequences(histogram, capacity),
        "length long, _first long, _pieces long, _per long, _sequence long, _offset long",
    )
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    skipped = counts.select("length", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_skipped"))
    within = Window.partitionBy("length", "_salt").orderBy(*order)
    ranked = salted.withColumn("_row", F.row_number().over(within) - 1).join(skipped, ["length", "_salt"])
    rank = F.col("_skipped") + F.col("_row")
    at = rank - F.col("_first")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter((at >= 0) & (at < F.col("_pieces")))
        .select(
            *pieces.columns,
            (F.col("_sequence") + F.floor(at / F.col("_per"))).alias("sequence_id"),
            (F.col("_offset") + at % F.col("_per") * F.col("length")).alias("offset"),
        )
    )


def pack_documents(
    spark: SparkSession,
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, with the training sequence and offset it takes.

    A document is its token ids followed by ``end_id``; only documents of more than
    ``capacity`` ids are cut. Columns: id, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of the piece's ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``; the pieces of a sequence leave no gap before its end.

    A null or empty text is one piece holding the end id. Rows with null or repeated ids
    are packed like any other; an empty table gives no rows; other columns are ignored.
    """
    work_root(spark)
    pieces = token_pieces(spark, documents, tokenizer_path, capacity, end_id, id_col, text_col).checkpoint()
    slots = assign_slots(spark, pieces, capacity, ["id", "piece", "ids_crc32"])
    return slots.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
