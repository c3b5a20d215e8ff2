"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Equal texts are merged first. The remaining texts are placed in a forest of buckets: at
every node they split on a few sampled coordinates of their MinHash signature, that is on
sampled shingles that similar texts share. A bucket that is small, or whose members
agree so often that splitting would only copy it, is compared by brute force on exact
shingle sets; other buckets split again. Every tree has coordinates of its own at every
depth, so trees lose a pair independently; as many are grown as find a pair at the
threshold with the target probability even if all its buckets split to the last depth.

Trees often gather the same texts; of buckets with equal members one is compared. Only texts
that lie in a bucket are shuffled, as text, which is smaller than its shingles.

Large buckets are compared in blocks, so no task holds more than two blocks, and tasks
return link counts and one edge per member instead of pairs. A pair that meets in several
buckets is counted in the one with the smallest number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tokens import balanced
from hirelens.llm.words import mixed, shingles
from hirelens.operators.graph import connected_components
from hirelens.operators.sifting import sift
from hirelens.sources.store import work_root

BRANCHES = 3
MAX_DEPTH = 4
BUCKET_ROWS = 512
BUCKET_SHINGLES = 1 << 21
SPLIT_BITS = 63 // BRANCHES  # of each coordinate in a split's packed value
DENSE = 0.5  # mean similarity from which a large bucket is compared instead of split


def _trees(threshold: float, recall: float) -> int:
    """How many trees find a pair at the threshold with probability ``recall``.

    A tree keeps the pair together if its root coordinate agrees and, at every depth, at
    least one of the coordinates that buckets split on.
    """
    kept = threshold * (1 - (1 - threshold) ** BRANCHES) ** MAX_DEPTH
    return math.ceil(math.log(1 - recall) / math.log(1 - kept))


def _signature_columns(trees: int) -> dict[str, str]:
    """Name and type: ``s<tree>`` for the roots, ``p<tree>_<depth>`` for the packed coordinates of a split."""
    splits = {f"p{t}_{d}": "long" for t in range(trees) for d in range(MAX_DEPTH)}
    return {f"s{t}": "int" for t in range(trees)} | splits


def _signatures(documents: DataFrame, trees: int) -> DataFrame:
    """(id, text_key, n, s0 ..., p0_0 ...): shingle count and MinHash signature of each text."""
    names = _signature_columns(trees)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, "text"):
            values, starts = shingles(batch.column("text"))
            sizes = np.diff(starts)
            filled = np.flatnonzero(sizes)

            def least(k: int) -> np.ndarray:
                found = np.zeros(len(sizes), np.int32)
                if len(filled):
                    ranks = (mixed(values, k + 1) >> np.uint64(33)).astype(np.int32)
                    found[filled] = np.minimum.reduceat(ranks, starts[filled])
                return found

            columns = [pa.array(least(k)) for k in range(trees)]
            for first in range(trees, trees + trees * MAX_DEPTH * BRANCHES, BRANCHES):
                packed = np.zeros(len(sizes), np.int64)
                for k in range(first, first + BRANCHES):  # least ranks differ in their low bits
                    packed = packed << SPLIT_BITS | least(k) & ((1 << SPLIT_BITS) - 1)
                columns.append(pa.array(packed))
            head = [batch.column("id"), batch.column("text_key"), pa.array(sizes)]
            yield pa.RecordBatch.from_arrays([*head, *columns], ["id", "text_key", "n", *names])

    kind = documents.schema["id"].dataType.simpleString()
    columns = ", ".join(f"{name} {of}" for name, of in names.items())
    keyed = documents.withColumn("text_key", F.unhex(F.md5("text")))
    return keyed.mapInArrow(sign, f"id {kind}, text_key binary, n long, {columns}")


def _leaf_buckets(texts: DataFrame, trees: int) -> DataFrame:
    """(rep, node, blocks): the buckets to compare, and into how many blocks each is cut."""
    roots = F.posexplode(F.array(*[F.xxhash64(F.lit(t), F.col(f"s{t}")) for t in range(trees)]))
    frontier = texts.select("rep", "n", roots.alias("tree", "node"))
    leaves = None
    for depth in range(MAX_DEPTH + 1):
        sizes = frontier.groupBy("node").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("total")).filter("members > 1")
        blocks = F.ceil(F.greatest(F.col("members") / BUCKET_ROWS, F.col("total") / BUCKET_SHINGLES)).cast("int")
        shared = frontier.join(sizes, "node").withColumn("blocks", blocks).select("rep", "n", "tree", "node", "members", "blocks").checkpoint()
        large = shared.filter("blocks > 1")
        if depth == MAX_DEPTH or large.isEmpty():
            done, frontier = shared, None
        else:
            packed = F.array(*[f"p{t}_{depth}" for t in range(trees)])[F.col("tree")]
            part = lambda b: F.shiftright("packed", b * SPLIT_BITS).bitwiseAND(F.lit((1 << SPLIT_BITS) - 1))
            split = F.explode(F.array(*[F.xxhash64("node", F.lit(b), part(b)) for b in range(BRANCHES)]))
            children = large.join(texts.drop("n"), "rep").withColumn("packed", packed)
            children = children.select("rep", "n", "tree", "node", "members", split.alias("child"))
            together = children.groupBy("node", "members", "child").count()
            alike = F.sum(F.col("count") * F.col("count")) / (BRANCHES * F.first("members") * F.first("members"))
            sparse = together.groupBy("node").agg(alike.alias("alike")).filter(F.col("alike") < DENSE).select("node").checkpoint()
            done = shared.join(sparse, "node", "left_anti")
            frontier = children.join(sparse, "node", "left_semi").select("rep", "n", "tree", F.col("child").alias("node"))
        done = done.select("rep", "node", "blocks")
        leaves = done if leaves is None else leaves.unionByName(done)
        if frontier is None:
            break
    return leaves


def _distinct_buckets(leaves: DataFrame) -> DataFrame:
    """The rows of one bucket of each set of members."""
    total = F.sum(F.xxhash64("rep").cast("decimal(20,0)"))
    buckets = leaves.groupBy("node").agg(F.count(F.lit(1)).alias("members"), total.alias("total"))
    return leaves.join(buckets.groupBy("members", "total").agg(F.min("node").alias("node")), "node", "left_semi")


def _compare(sets: list[np.ndarray], side: np.ndarray | None, threshold: float) -> np.ndarray:
    """Which members of a bucket are similar; given their sides, only across them."""
    m = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(m), sizes)
    common = count[code] > 1
    place = np.cumsum(count > 1) - 1
    row, column = row[common], place[code[common]]
    both = np.zeros((m, m), np.float32)
    width = 4096
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int((count > 1).sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        held = np.zeros((m, width), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        both += held @ held.T
    similar = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-6
    np.fill_diagonal(similar, False)
    if side is not None:
        similar &= side[:, None] != side[None, :]
    return similar


def _bucket_links(node: int, low: int, high: int, rows: dict[str, list], threshold: float) -> Iterator[tuple]:
    """(rep, linked, links) for the members of one block of a bucket, or across two of its blocks."""
    reps, copies = rows["rep"], np.array(rows["copies"], np.int64)
    similar = _compare(rows["shingles"], None if low == high else np.array(rows["side"]), threshold)
    members = np.flatnonzero(similar.any(axis=1))
    if not len(members):
        return
    root = np.arange(len(reps))
    while True:  # the smallest place that links reach
        least = np.minimum(root, np.where(similar, root[None, :], len(reps)).min(axis=1))
        if (least == root).all():
            break
        root = least
    earlier: dict[int, list[int]] = {}
    for i in members.tolist():
        for other in rows["nodes"][i]:
            if other < node:
                earlier.setdefault(other, []).append(i)
    for places in earlier.values():
        if len(places) > 1:
            similar[np.ix_(places, places)] = False
    links = similar @ copies
    for i in members.tolist():
        yield reps[i], reps[root[i]], int(links[i])


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """(rep, linked, links) from bucket rows that carry their texts."""
    kind = members.schema["rep"].dataType
    keys = ["node", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["rep", "copies", "nodes", "shingles", "side"]
        held: dict[str, list] = {n: [] for n in names}
        current = None
        for batch in balanced(batches, "text"):
            group = np.stack([batch.column(k).to_numpy() for k in keys])
            cuts = (np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1).tolist()
            values, starts = shingles(batch.column("text"))
            columns = {n: batch.column(n).to_pylist() for n in names if n != "shingles"}
            columns["shingles"] = [np.unique(values[a:b]) for a, b in zip(starts, starts[1:], strict=False)]
            out = []
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if a == b:
                    continue
                key = tuple(group[:, a].tolist())
                if key != current:
                    if len(held["rep"]) > 1:
                        out += _bucket_links(*current, held, threshold)
                    held, current = {n: [] for n in names}, key
                for n in names:
                    held[n] += columns[n][a:b]
            yield _rows(out)
        if len(held["rep"]) > 1:
            yield _rows(list(_bucket_links(*current, held, threshold)))

    def _rows(found: list[tuple]) -> pa.RecordBatch:
        reps, linked, links = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(reps, to_arrow), pa.array(linked, to_arrow), pa.array(links, pa.int64())], ["rep", "linked", "links"])

    from pyspark.sql.pandas.types import to_arrow_type

    to_arrow = to_arrow_type(kind)
    ordered = members.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(compare, f"rep {kind.simpleString()}, linked {kind.simpleString()}, links long")


def near_duplicates(
    documents: DataFrame, threshold: float = 0.8, recall: float = 0.999, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``; texts of one to four words have one shingle.
    ``n_links`` counts the document's links, copies included; ``class_id`` is the least
    id that links lead to, its own if there are none. A pair at the threshold is found
    with probability ``recall`` or more, a closer one more surely.

    Null, empty and blank texts are linked only to equal ones (null counts as empty). Rows
    that share an id count as one document with several texts. Rows with a null id have a
    null class unless a copy has an id. Other columns are ignored.
    """
    work_root(documents.sparkSession)
    trees = _trees(threshold, recall)
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    signed = _signatures(rows, trees).checkpoint()
    merged = [F.min(c).alias(c) for c in ("n", *_signature_columns(trees))]
    texts = signed.groupBy("text_key").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), *merged).checkpoint()

    leaves = _distinct_buckets(_leaf_buckets(texts.filter("n > 0 and rep is not null"), trees).checkpoint())
    placed = leaves.groupBy("rep").agg(F.collect_list(F.struct("node", "blocks")).alias("leaves"))
    placed = placed.join(texts.select("rep", "copies"), "rep").withColumn("nodes", F.col("leaves.node")).checkpoint()
    held, _ = sift(rows.withColumnRenamed("id", "rep"), placed, "rep")
    inner = placed.join(held, "rep").select("rep", "copies", "nodes", "text", F.explode("leaves").alias("leaf")).select("*", "leaf.*").drop("leaf")
    side = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    paired = inner.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")).drop("other", "blocks")
    links = _links(paired, threshold).checkpoint()

    classes = connected_components(links.filter("rep != linked"), "rep", "linked")
    counted = links.groupBy("rep").agg(F.sum("links").alias("links"))
    found = texts.select("text_key", "rep", "copies").join(counted, "rep", "left").join(classes.withColumnRenamed("node", "rep"), "rep", "left")
    found = found.select("text_key", F.coalesce("component", "rep").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select(F.col("id").alias(id_col), "text_key").join(found, "text_key").select(id_col, "class_id", "n_links")


def one_of_each_class(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row of each class of near-duplicates, with its columns.

    Rows are judged by their texts: ids may be null, and one id may stand for several
    texts. The row with the least id stays, one without an id only if no other has one.
    Null and empty texts count as equal to each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.unhex(F.md5(text))
    rows = documents.select(F.xxhash64(text).alias("_place"), key.alias("_key"), F.col("doc_id").alias("_id"), "text")
    classes = near_duplicates(rows, threshold, recall, id_col="_place")
    alike = rows.groupBy("_place", "_key", "_id").agg(F.count(F.lit(1)).alias("_rows"))
    classed = alike.join(classes.select("_place", "class_id").distinct(), "_place").select("class_id", "_key", "_id", "_rows").checkpoint()
    least = F.min(F.struct(F.col("_id").isNull().alias("missing"), "_id", "_key", "_rows")).alias("least")
    chosen = classed.groupBy("class_id").agg(least, F.sum("_rows").alias("_members")).checkpoint()
    keyed = documents.withColumn("_key", key)
    # Rows alone in their class stay where they are; only the others are shuffled.
    shared, alone = sift(keyed, classed.join(chosen.filter("_members > 1"), "class_id", "left_semi"), "_key")
    chosen = chosen.select("least._key", "least._id", "least._rows")
    single, repeated = (
        shared.join(chosen.filter(which), "_key").filter(F.col("doc_id").eqNullSafe(F.col("_id"))) for which in ("_rows = 1", "_rows > 1")
    )
    kept = single.unionByName(repeated.dropDuplicates(["_key"]))
    return kept.select(*documents.columns).unionByName(alone.select(*documents.columns))
