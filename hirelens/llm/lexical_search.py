"""Rank all documents for each query text by a term-frequency score, through prefix trees of documents.

Each document is kept as a vector of the terms that queries use, most frequent term first,
so that documents with the same frequent terms share a path of a prefix tree. Tasks build
one tree for each block of documents. For every query they descend it depth first, most
promising branch first: a branch's largest term frequencies and its smallest length
measure bound the scores below it, and branches that cannot reach the query's best
documents so far are cut off.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.tokens import balanced
from hirelens.llm.words import Words, split_words
from hirelens.sources.store import work_root

QUERIES_PER_PASS = 20_000
BLOCK_ENTRIES = 1 << 20  # term entries of the documents in one tree
LEAF_DOCUMENTS = 128
_MERGES = 32
_NO_ID = np.iinfo(np.int64).max

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
_TERM_BYTES = np.full(256, ord(" "), np.uint8)
_TERM_BYTES[128:] = np.arange(128, 256)
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _TERM_BYTES[_c] = _c
    if _c >= ord("a"):
        _TERM_BYTES[_c - 32] = _c


def terms(texts: pa.Array) -> Words:
    """The terms of each text, with A to Z in lower case; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    mapped = _TERM_BYTES[np.frombuffer(data or b"", np.uint8)[starts[0] : starts[-1]]]
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer((starts - starts[0]).tobytes()), pa.py_buffer(mapped.tobytes())))


class Queries(NamedTuple):
    """Distinct terms of query i: ``terms[starts[i]:starts[i + 1]]``, places in ``vocabulary``."""

    vocabulary: pa.Array
    terms: np.ndarray
    starts: np.ndarray


def _read_queries(texts: list[str | None]) -> Queries:
    words = terms(pa.array(texts, pa.string()))
    sets = [np.unique(words.codes[a:b]) for a, b in zip(words.starts, words.starts[1:], strict=False)]
    return Queries(words.vocabulary, np.concatenate([*sets, np.empty(0, np.int64)]).astype(np.int64), np.cumsum([0, *map(len, sets)]))


def _vectors(spark: SparkSession, documents: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """(id, n, terms, counts): each document's number of terms, and how often it has each of the vocabulary."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in balanced(batches, "text"):
            words = terms(batch.column("text"))
            place = pc.fill_null(pc.index_in(words.vocabulary, known), -1).to_numpy(zero_copy_only=False)
            found = place[words.codes] if len(words.codes) else np.empty(0, np.int64)
            document = np.repeat(np.arange(batch.num_rows), np.diff(words.starts))[found >= 0]
            pairs, tf = np.unique(document * len(known) + found[found >= 0], return_counts=True)
            starts = pa.array(np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(starts, pa.array(v.astype(np.int32))) for v in (pairs % max(len(known), 1), tf)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(words.starts)), *lists], ["id", "n", "terms", "counts"])

    return documents.mapInArrow(count, "id long, n long, terms array<int>, counts array<int>")


class Tree:
    """A prefix tree over documents given as (document, term, frequency) entries.

    Documents are put in the order of their vectors, so every branch is a run of leaves and
    every leaf a run of documents. A branch of few documents is a leaf; small neighbouring
    branches share one.
    """

    def __init__(self, ids: np.ndarray, measure: np.ndarray, document: np.ndarray, term: np.ndarray, tf: np.ndarray):
        """``term`` numbers terms by falling frequency; entries are sorted by document, then term."""
        starts = np.searchsorted(document, np.arange(len(ids) + 1))
        packed = term.astype(">u4").tobytes()
        bounds = (starts * 4).tolist()
        order = np.array(sorted(range(len(ids)), key=lambda i: packed[bounds[i] : bounds[i + 1]]), np.int64)
        self.ids, self.measure = ids[order], measure[order]
        self._branch(self._shared(term, starts[:-1][order], np.diff(starts)[order]))

        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        position = place[document]
        by_term = np.lexsort((position, term))
        self.position, self.tf, term = position[by_term], tf[by_term].astype(np.int64), term[by_term]
        leaf = np.searchsorted(self.leaves, self.position, "right") - 1
        first = np.flatnonzero(np.concatenate([[True], (np.diff(term) != 0) | (np.diff(leaf) != 0)]))
        self.entry_start = np.concatenate([first, [len(term)]])
        self.entry_leaf, self.entry_most = leaf[first], np.maximum.reduceat(self.tf, first)
        self.entry_term = term[first]
        self.least = np.minimum.reduceat(self.measure, self.leaves[:-1])

    @staticmethod
    def _shared(term: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How many leading terms each document shares with the one before it."""
        least = np.minimum(size[1:], size[:-1])
        first = np.concatenate([[0], np.cumsum(least + 1)])  # one place more each, where the comparison ends
        step = np.arange(first[-1]) - np.repeat(first[:-1], least + 1)
        inside = step < np.repeat(least, least + 1)
        a, b = (np.where(inside, np.repeat(s, least + 1) + step, 0) for s in (start[1:], start[:-1]))
        differs = ~inside | (term[a] != term[b])
        stop = np.where(differs, step, np.iinfo(np.int64).max)
        return np.concatenate([[0], np.minimum.reduceat(stop, first[:-1])]) if len(least) else np.zeros(1, np.int64)

    def _branch(self, shared: np.ndarray) -> None:
        """Cut the documents into leaves, and note each inner branch's children as runs of leaves."""
        inner, spans, leaves = [(0, len(shared))], {}, []
        while inner:
            low, high = inner.pop()
            depth = shared[low + 1 : high]
            cuts = [low, *(np.flatnonzero(depth == depth.min(initial=1 << 60)) + low + 1).tolist(), high]
            children, begin = [], low
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b - begin > LEAF_DOCUMENTS and a > begin:
                    children.append((begin, a))
                    begin = a
            children.append((begin, high))
            spans[low, high] = children
            for a, b in children:
                if b - a > LEAF_DOCUMENTS:
                    inner.append((a, b))
                else:
                    leaves.append(a)
        self.leaves = np.array([*sorted(leaves), len(shared)], np.int64)
        number = {int(p): i for i, p in enumerate(self.leaves)}
        self.children = {
            (number[low], number[high]): np.array([number[a] for a, _ in below] + [number[high]])
            for (low, high), below in spans.items()
        }

    def search(self, wanted: np.ndarray, weight: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that may belong to it for a query of these terms."""
        low, high = np.searchsorted(self.entry_term, wanted), np.searchsorted(self.entry_term, wanted, "right")
        row = np.repeat(np.arange(len(wanted)), high - low)
        if not len(row):
            return
        entry = np.arange(len(row)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)
        most = np.zeros((len(wanted), len(self.leaves) - 1), np.int64)
        most[row, self.entry_leaf[entry]] = self.entry_most[entry]
        by_leaf = np.argsort(self.entry_leaf[entry], kind="stable")
        entry, entry_weight = entry[by_leaf], weight[row[by_leaf]]
        leaf_entries = np.searchsorted(self.entry_leaf[entry], np.arange(len(self.leaves)))

        stack = [(_NO_ID, 0, len(self.leaves) - 1)]
        while stack:
            bound, first, last = stack.pop()
            if bound < best.floor:
                continue
            cuts = self.children[first, last]
            tops = np.maximum.reduceat(most[:, first:last], cuts[:-1] - first, axis=1)
            least = np.minimum.reduceat(self.least[first:last], cuts[:-1] - first)
            bounds = (weight[:, None] * saturation(tops, least)).sum(axis=0)
            reached, leaf = bounds >= best.floor, np.diff(cuts) == 1
            self._score(cuts[:-1][reached & leaf], leaf_entries, entry, entry_weight, best)
            inner = np.flatnonzero(reached & ~leaf)
            for child in inner[np.argsort(bounds[inner], kind="stable")].tolist():
                stack.append((int(bounds[child]), int(cuts[child]), int(cuts[child + 1])))

    def _score(self, leaves, leaf_entries, entry, weight, best: Best) -> None:
        """Score the documents of some leaves exactly."""
        count = leaf_entries[leaves + 1] - leaf_entries[leaves]
        if not count.sum():
            return
        at = np.arange(count.sum()) + np.repeat(leaf_entries[leaves] - np.cumsum(count) + count, count)
        start, size = self.entry_start[entry[at]], self.entry_start[entry[at] + 1] - self.entry_start[entry[at]]
        one = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
        position = self.position[one]
        part = np.repeat(weight[at], size) * saturation(self.tf[one], self.measure[position])
        low = self.leaves[leaves[0]]
        score = np.bincount(position - low, part).astype(np.int64)  # exact: scores stay below 2^53
        found = np.flatnonzero(score >= best.floor)
        best.offer(score[found], self.ids[found + low])


def saturation(tf: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term's frequency is worth in a document of some length measure, in whole numbers."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * measure)


class Best:
    """The best documents of one query so far: by falling score, then rising id."""

    def __init__(self, most: int):
        self.most, self.floor = most, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(scores):
            scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
            kept = np.lexsort((ids, -scores))[: self.most]
            self.scores, self.ids = scores[kept], ids[kept]
            if len(kept) == self.most:
                self.floor = int(self.scores[-1])


def rank_documents(
    spark: SparkSession,
    documents: DataFrame,
    queries: DataFrame,
    most: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    queries_per_pass: int = QUERIES_PER_PASS,
) -> DataFrame:
    """(``item_id``, ``rank``, document id, ``score``): the ``most`` best documents for each row of ``queries``.

    A score sums, over the distinct terms of the query's ``text``, the term's weight (rarer
    terms weigh more) times a value that grows with its frequency and falls with the
    document's length; all documents count in the statistics. Only scores above 0 are
    listed; equal ones go by id. Tasks hold the terms of ``queries_per_pass`` queries and
    their best documents; more queries take further passes.

    Document ids are whole numbers. Null and empty texts, on either side, match nothing.
    Rows that repeat an id are ranked one by one, those without an id after their equals;
    repeated queries share one ranking's numbers, so keep ``item_id`` unique.
    """
    work_root(spark)
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    passes = max(-(-queries.count() // queries_per_pass), 1)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    item_type = queries.schema["item_id"].dataType.simpleString()
    ranked = spark.createDataFrame([], f"item_id {item_type}, rank int, {id_col} long, score long")
    for number in range(passes):
        listed = queries.filter(part == number).select("item_id", F.col("text").cast("string")).collect()
        if listed:
            found = _search(spark, rows, _read_queries([r["text"] for r in listed]), most)
            names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(listed)], f"query int, item_id {item_type}")
            found = found.join(F.broadcast(names), "query")
            ranked = ranked.unionByName(found.select("item_id", "rank", F.col("id").alias(id_col), "score"))
    return ranked


def _search(spark: SparkSession, rows: DataFrame, queries: Queries, most: int) -> DataFrame:
    """(query, rank, id, score) for queries by their place."""
    vectors = _vectors(spark, rows, queries.vocabulary).filter("n > 0").checkpoint()
    documents, length = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(queries.vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
    shared = spark.sparkContext.broadcast((queries.terms, queries.starts, weight, rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, starts, weight, rank = shared.value
        wanted = [terms[a:b] for a, b in zip(starts, starts[1:], strict=False)]
        best = [Best(most) for _ in wanted]
        for ids, n, sizes, term, tf in _blocks(batches):
            document = np.repeat(np.arange(len(ids)), sizes)
            order = np.lexsort((rank[term], document))
            tree = Tree(ids, 50 + 50 * n * documents // length, document, rank[term][order], tf[order])
            for query, top in zip(wanted, best, strict=True):
                tree.search(rank[query], weight[query], top)
        query = np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([np.empty(0, np.int64), *[getattr(b, k) for b in best]]) for k in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)], ["query", "id", "score"])

    found = vectors.filter(F.size("terms") > 0).mapInArrow(search, "query int, id long, score long")
    found = found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(_MERGES)))
    for keys in (["query", "part"], ["query"]):  # many tasks' lists of one query meet in parts first
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return found.select("query", "rank", "id", "score")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, n, sizes, terms, counts) of runs of documents with about BLOCK_ENTRIES term entries each."""
    held, entries = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("terms")
        ids = pc.fill_null(batch.column("id"), _NO_ID).to_numpy()
        sizes = pc.list_value_length(lists).to_numpy()
        held.append((ids, batch.column("n").to_numpy(), sizes, lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()))
        entries += int(sizes.sum())
        if entries >= BLOCK_ENTRIES:
            yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
            held, entries = [], 0
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
