"""Remove passages that occur more than once in a corpus, to the byte, by suffix order.

Strings of a fixed number of bytes are looked for. Each has an anchor, the part of it with
the least hash, so equal strings share their anchors wherever they stand. One row for each
run of strings with a common anchor tells which runs occur again as a whole. Runs that
share an anchor but differ elsewhere hold the ends of repeated passages: only their bytes
are brought together by anchor and put in suffix order. There the nearest suffix from a
smaller position, before or after, is the longest earlier match of each suffix (its longest
previous factor), and the nearest from a larger position its longest later one.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tokens import balanced
from hirelens.operators.sifting import sift
from hirelens.sources.store import work_root

ANCHOR = 128
SLICE = 1 << 20
SORTED_RUNS = 512  # of one anchor; more are compared by hash
_DRAW = np.random.default_rng(13)
_BYTE = _DRAW.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = int(_DRAW.integers(0, 1 << 62)) * 4 + 1


@functools.lru_cache(maxsize=4)
def _powers(factor: int, size: int) -> np.ndarray:
    """1, factor, factor², ... modulo 2^64."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, factor, np.uint64)]))


def marks(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(first, size, anchor, core) of runs of string starts that share an anchor.

    Every string of ``length`` bytes has as anchor its ANCHOR bytes with the least hash, so
    equal strings have equal anchors, wherever they stand. ``core`` is a hash of all that
    the run's strings cover. Texts lie end to end in ``data``.
    """
    size = SLICE + length
    power, inverse = _powers(_FACTOR, size), _powers(pow(_FACTOR, -1, 1 << 64), size)
    out = []
    for low in range(0, len(data) - length + 1, SLICE):
        part = data[low : low + size - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[part] * power[: len(part)])])
        grams = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(part) - ANCHOR + 1]
        least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
        window, reach = length - ANCHOR + 1, 1
        while reach < window:  # the least of ``reach`` places, then of twice as many
            step = min(reach, window - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        inside = starts[(starts >= low) & (starts < low + len(at))] - low
        cut = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1, inside]))
        end = np.concatenate([cut[1:], [len(at)]])
        text = np.searchsorted(starts, cut + low, "right") - 1
        end = np.minimum(end, starts[text + 1] - low - length + 1)
        kept = end > cut
        cut, end = cut[kept], end[kept]
        core = (sums[end + length - 1] - sums[cut]) * inverse[cut] + (at[cut] - cut).astype(np.uint64) * np.uint64(_FACTOR)
        out.append((cut + low, end - cut, grams[at[cut]], core))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True)) if out else tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))


def _marks(documents: DataFrame, length: int) -> DataFrame:
    """(text_key, id, start, size, anchor, core): the runs of each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, "body", 4 * SLICE):
            body = batch.column("body")
            starts = np.concatenate([[0], np.cumsum(pc.binary_length(body).to_numpy(), dtype=np.int64)])
            data = np.frombuffer(b"".join(body.to_pylist()), np.uint8)
            start, size, anchor, core = marks(data, starts, length)
            text = np.searchsorted(starts, start, "right") - 1
            columns = [start - starts[text], size, anchor.view(np.int64), core.view(np.int64)]
            names = ["text_key", "id", "start", "size", "anchor", "core"]
            yield pa.RecordBatch.from_arrays([*[batch.column(k).take(pa.array(text)) for k in names[:2]], *map(pa.array, columns)], names)

    kind = documents.schema["id"].dataType.simpleString()
    found = documents.filter(F.octet_length("body") >= length).select("id", "text_key", "body")
    return found.mapInArrow(find, f"text_key binary, id {kind}, start long, size long, anchor long, core long")


def matched(runs: list[tuple[bytes, int]], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string occurs earlier and whether it occurs later among some runs.

    A run is given by its bytes and its number of strings; strings count through all runs.
    Their suffix order compares ``length`` bytes and leaves equal ones by position, so the
    previous and next smaller position with a full match can only be the neighbour before.
    """
    strings = [data[i : i + length] for data, size in runs for i in range(size)]
    order = sorted(range(len(strings)), key=strings.__getitem__)
    same = np.fromiter((strings[a] == strings[b] for a, b in zip(order, order[1:], strict=False)), bool, max(len(order) - 1, 0))
    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[np.array(order[1:], int)], later[np.array(order[:-1], int)] = same, same
    return earlier, later


def _sorted_matches(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(text_key, start, end) of repeated strings in runs of one anchor, which a task holds together."""

    def compare(held: list[dict]) -> Iterator[tuple]:
        earlier, later = matched([(r["data"], r["size"]) for r in held], length)
        found = earlier if keep_first else earlier | later
        ends = np.cumsum([0, *[r["size"] for r in held]])
        for row, a, b in zip(held, ends, ends[1:], strict=False):
            edge = np.flatnonzero(np.diff(np.concatenate([[False], found[a:b], [False]]).astype(np.int8)))
            for low, high in edge.reshape(-1, 2).tolist():
                yield row["text_key"], row["start"] + low, row["start"] + high + length - 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if held and row["anchor"] != held[0]["anchor"]:
                    out += compare(held)
                    held = []
                held.append(row)
            yield _batch(out)
        yield _batch(list(compare(held)) if held else [])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        types = (pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["text_key", "start", "end"])

    placed = runs.repartition("anchor").sortWithinPartitions("anchor", "first", "text_key", "start")
    return placed.select("anchor", "text_key", "start", "size", "data").mapInArrow(search, "text_key binary, start long, end long")


def _counted_matches(runs: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for anchors of very many runs: their strings are counted by hash, over all tasks."""
    string = F.transform(F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.unhex(F.md5(F.substring("data", i + 1, F.lit(length)))))
    each = runs.select("first", "text_key", "start", F.posexplode(string).alias("at", "string"))
    place = F.struct("first", "text_key", F.col("start") + F.col("at"))
    counted = each.groupBy("string").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("least")).filter("n > 1")
    found = each.join(counted, "string")
    if keep_first:
        found = found.filter(~place.eqNullSafe(F.col("least")))
    start = F.col("start") + F.col("at")
    return found.select("text_key", start.alias("start"), (start + length).alias("end"))


def _repeats(documents: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """(text_key, spans, original): what to remove from each text; ``original`` is the least id of a text with copies."""
    spark = documents.sparkSession
    folder = f"{work_root(spark)}/repeats-{uuid.uuid4().hex}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    every = stored(_marks(documents, length), "every")
    often = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    found = sift(every, often, "anchor")[0].groupBy("text_key", "start", "size", "anchor", "core")
    found = stored(found.agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")), "found")

    least = F.min(F.struct("first", "text_key", "start", "size")).alias("least")
    cores = found.groupBy("anchor", "core").agg(F.sum("n").alias("n"), least)
    shared = cores.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs"), F.sum("n").alias("total")).filter("total > 1").drop("total")
    known = stored(cores.join(shared, "anchor").select("anchor", "core", "n", "runs", "least.*"), "known")

    again = known.filter("n > 1").select("anchor", "core", *[F.col(c).alias(f"_{c}") for c in ("text_key", "start")])
    whole = found.join(again, ["anchor", "core"])
    if keep_first:
        whole = whole.filter((F.col("text_key") != F.col("_text_key")) | (F.col("start") != F.col("_start")))
    spans = whole.select("text_key", "start", (F.col("start") + F.col("size") + length - 1).alias("end"))

    places = known.filter("runs > 1").groupBy("text_key", "first").agg(F.collect_list(F.struct("anchor", "runs", "start", "size")).alias("places"))
    texts = sift(documents.filter(F.octet_length("body") >= length), places, "text_key")[0].select(F.col("text_key").alias("_key"), "id", "body")
    at_first = (F.col("_key") == F.col("text_key")) & F.col("id").eqNullSafe(F.col("first"))
    data = F.substring("body", (F.col("start") + 1).cast("int"), (F.col("size") + length - 1).cast("int"))
    runs = texts.join(places, at_first).select("text_key", "first", "body", F.explode("places").alias("place"))
    runs = stored(runs.select("text_key", "first", "body", "place.*").withColumn("data", data).drop("body"), "runs")
    spans = spans.unionByName(_sorted_matches(runs.filter(F.col("runs") <= SORTED_RUNS), length, keep_first))
    spans = spans.unionByName(_counted_matches(runs.filter(F.col("runs") > SORTED_RUNS), length, keep_first))
    spans = spans.groupBy("text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    original = F.struct(F.min("first").alias("id")).alias("original")
    copied = found.filter("n > 1").groupBy("text_key").agg(original)
    return stored(spans.join(copied if keep_first else copied.limit(0), "text_key", "full"), "spans")


def remove_repeats(
    documents: DataFrame, length: int = 400, keep_first: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    A byte goes if it lies in a string of ``length`` UTF-8 bytes that also starts at an
    earlier place of the corpus: in the same text, or in that of a smaller id. Without
    ``keep_first`` it goes if the string starts at any other place, so no copy stays.
    ``n_spans`` counts the runs of removed bytes. Matches do not cross texts.

    Null texts count as empty; texts shorter than ``length`` stay whole. Rows that share id
    and text are one document to ``keep_first``, and all keep what the first keeps; a null
    id comes before all others. Cuts may split a character, so ``kept`` is binary.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = documents.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("text_key"), text.cast("binary").alias("body"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, "body"):
            removed, n_spans, kept = [], [], []
            for body, spans, copy in zip(*(batch.column(c).to_pylist() for c in ("body", "spans", "copy")), strict=True):
                merged: list[list[int]] = []
                for a, b in [(0, len(body))] if copy else sorted((s["start"], s["end"]) for s in spans or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], b)
                    else:
                        merged.append([a, b])
                edges = [0, *[e for span in merged for e in span], len(body)]
                kept.append(b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                removed.append(len(body) - len(kept[-1]))
                n_spans.append(len(merged))
            sizes = pc.binary_length(batch.column("body")).cast(pa.int64())
            columns = [batch.column("id"), sizes, pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    repeats = _repeats(rows, length, keep_first)
    touched, untouched = sift(rows, repeats, "text_key")
    joined = touched.join(repeats, "text_key", "left").unionByName(untouched, allowMissingColumns=True)
    copy = F.col("original").isNotNull() & ~F.col("original.id").eqNullSafe(F.col("id"))
    kind = rows.schema["id"].dataType.simpleString()
    out = joined.select("id", "body", "spans", F.coalesce(copy, F.lit(False)).alias("copy"))
    out = out.mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)
