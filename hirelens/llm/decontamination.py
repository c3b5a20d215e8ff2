"""Find benchmark items inside documents: MinHash containment search, then exact checks.

Each item keeps the shingles that are its minima under a number of hash functions. A
document holds such a minimum with a probability equal to the share of the item's
shingles that it contains, however long the document is, so counting the minima present
estimates containment where comparing two whole-set signatures would fail. Documents are
partitioned by size: long ones meet more minima by chance and must show more of them.
Candidates are then checked on the exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.tokens import balanced
from hirelens.llm.words import mixed, shingles

MINIMA = 16
#: (largest number of shingles in a document, minima that it must hold at least).
SIZE_PARTITIONS = ((1 << 10, 2), (1 << 14, 4), (1 << 62, 6))
ITEMS_PER_PASS = 50_000
_TABLE_BITS = 22


class ItemIndex(NamedTuple):
    """Items' shingle sets end to end, and the sorted minima with their owners."""

    ids: np.ndarray
    sets: np.ndarray
    starts: np.ndarray
    minima: np.ndarray
    owners: np.ndarray
    present: np.ndarray


def index_items(ids: list, texts: list[str | None]) -> ItemIndex:
    """The search structure of a block of items; repeated minima count as often as they won."""
    values, starts = shingles(pa.array(texts, pa.string()))
    sets = [np.unique(values[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
    minima = [s[np.argmin(mixed(s, k + 101))] for s in sets if len(s) for k in range(MINIMA)]
    owners = np.repeat([i for i, s in enumerate(sets) if len(s)], MINIMA)
    minima = np.array(minima, np.uint64)
    order = np.argsort(minima, kind="stable")
    present = np.zeros(1 << _TABLE_BITS, bool)
    present[minima >> np.uint64(64 - _TABLE_BITS)] = True
    ends = np.cumsum([0, *map(len, sets)])
    flat = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    return ItemIndex(np.array(ids, object), flat, ends, minima[order], owners[order].astype(np.int64), present)


def contained(index: ItemIndex, values: np.ndarray, starts: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
    """(document place, item place, containment) of the items found in a batch of documents."""
    near = np.flatnonzero(index.present[values >> np.uint64(64 - _TABLE_BITS)])
    first = np.searchsorted(index.minima, values[near])
    last = np.searchsorted(index.minima, values[near], "right")
    near, first, last = near[last > first], first[last > first], last[last > first]
    if not len(near):
        return
    document = np.searchsorted(starts, near, "right") - 1
    _, once = np.unique(np.stack([document, first]), axis=1, return_index=True)  # a repeated shingle counts once
    document, first, last = document[once], first[once], last[once]
    spread = last - first
    at = np.arange(spread.sum()) + np.repeat(first - np.cumsum(spread) + spread, spread)
    pairs, held = np.unique(np.stack([np.repeat(document, spread), index.owners[at]]), axis=1, return_counts=True)
    sizes = np.diff(starts)[pairs[0]]
    needed = np.array([n for _, n in SIZE_PARTITIONS])[np.searchsorted([s for s, _ in SIZE_PARTITIONS], sizes)]
    pairs = pairs[:, held >= needed]
    for d in np.unique(pairs[0]).tolist():
        text = np.unique(values[starts[d] : starts[d + 1]])
        for i in pairs[1, pairs[0] == d].tolist():
            item = index.sets[index.starts[i] : index.starts[i + 1]]
            place = np.minimum(np.searchsorted(text, item), len(text) - 1)
            share = float((text[place] == item).mean())
            if share >= threshold:
                yield d, i, share


def find_items(
    spark: SparkSession,
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """(document id, ``item_id``, ``containment``) for each item that a document contains.

    An item is contained if at least ``threshold`` of its distinct five-word shingles
    occur in the document. Shorter items are one shingle and match only texts of the same
    words. Items go to the tasks in blocks of ``items_per_pass``, one pass over the
    documents for each block; nothing else is broadcast. Null and empty texts, of either
    side, are in no pair; equal items are reported each; null ids stay null.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    item_kind = items.schema["item_id"].dataType.simpleString()
    schema = f"id {kind}, item_id {item_kind}, containment double"
    blocks = -(-items.count() // items_per_pass)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))
    found = spark.createDataFrame([], schema)
    for number in range(blocks):
        listed = items.filter(block == number).select("item_id", "text").toPandas()
        texts = [t if isinstance(t, str) else None for t in listed["text"]]
        ids = [None if i != i else i for i in listed["item_id"].astype(object)]
        found = found.unionByName(_search(spark, rows, index_items(ids, texts), threshold, schema, items.schema["item_id"].dataType))
    return found.withColumnRenamed("id", id_col)


def _search(spark, rows: DataFrame, index: ItemIndex, threshold: float, schema: str, item_type) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_type

    shared, arrow = spark.sparkContext.broadcast(index), to_arrow_type(item_type)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in balanced(batches, "text"):
            hits = list(contained(index, *shingles(batch.column("text")), threshold))
            documents, items, shares = zip(*hits, strict=True) if hits else ((), (), ())
            ids = batch.column("id").take(pa.array(documents, pa.int64()))
            found = pa.array([index.ids[i] for i in items], arrow)
            yield pa.RecordBatch.from_arrays([ids, found, pa.array(shares, pa.float64())], ["id", "item_id", "containment"])

    return rows.mapInArrow(search, schema)


def clean_documents(spark: SparkSession, documents: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with their columns.

    Rows are judged by their texts, so null and repeated ids make no difference.
    """
    keyed = documents.withColumn("_key", F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit("")))))
    leaks = find_items(spark, keyed, items, threshold, id_col="_key").select("_key").distinct()
    return keyed.join(leaks, "_key", "left_anti").select(*documents.columns)
