"""Document quality scores learned from preference pairs (Bradley-Terry).

The probability that one document is preferred to another is the logistic function of
the difference of their scores, which are linear in a few whole-text features. Every
labelled document is set against some of the other label; the features come from Spark SQL
expressions. Newton's method finds the weights from sums over all pairs, which tasks
compute. The score at the exact quantile that separates the labelled share of bad
documents becomes 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.measures import text_measures
from hirelens.operators.quantiles import exact_quantiles_global
from hirelens.sources.store import work_root

BLOCK_ROWS = 256
OPPONENTS = 16  # at least so many of each label in a block, on average
RIDGE = 1e-3


class Ranking(NamedTuple):
    weights: np.ndarray
    threshold: float


def features(m: Column) -> list[Column]:
    """Bounded or slowly growing numbers that describe a text, from its measures."""
    over = lambda a, b: m[a] / F.greatest(m[b], F.lit(1))
    return [
        F.least(over("n_symbols", "n_words"), F.lit(2.0)),
        over("n_upper", "word_chars"),
        F.least(over("n_marks", "n_words"), F.lit(2.0)),
        over("n_digits", "word_chars"),
        over("n_dup_lines", "n_lines"),
        over("n_repeat_words", "n_words"),
        F.log1p(m["n_words"]) / 10,
        (m["n_words"] < 50).cast("double"),
        F.least(over("word_chars", "n_words"), F.lit(30.0)) / 10,
        F.log1p(over("n_words", "n_lines")) / 5,
    ]


def _pair_blocks(labelled: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """(good, bad): the features of documents to compare with each other, one row per block.

    Blocks hold some ``BLOCK_ROWS`` documents by a hash of their ids. Each document is in
    one; those of a rare label are in as many as it takes for every block to have some.
    """
    blocks = -(-(n_good + n_bad) // BLOCK_ROWS)
    copies = lambda n: min(blocks, -(-OPPONENTS * blocks // n))
    times = F.when(F.col("quality") == 1, copies(n_good)).otherwise(copies(n_bad))
    first = F.pmod(F.xxhash64("_id", "x"), F.lit(blocks))
    block = F.explode(F.transform(F.sequence(F.lit(0), times - 1), lambda i: F.pmod(first + i, F.lit(blocks))))
    of = lambda label, name: F.flatten(F.collect_list(F.when(F.col("quality") == label, F.col("x")))).alias(name)
    return labelled.select("x", "quality", block.alias("block")).groupBy("block").agg(of(1, "good"), of(0, "bad")).select("good", "bad")


def _fit_weights(blocks: DataFrame, width: int) -> np.ndarray:
    """Newton's method on all pairs of the blocks; tasks return only sums."""
    w = np.zeros(width)
    for _ in range(50):

        def sums(batches: Iterator[pa.RecordBatch], w: np.ndarray = w) -> Iterator[pa.RecordBatch]:
            total = np.zeros(1 + width + width * width)
            for batch in batches:
                for good, bad in zip(batch.column("good"), batch.column("bad"), strict=True):
                    good, bad = (side.values.to_numpy().reshape(-1, width) for side in (good, bad))
                    difference = (good[:, None] - bad[None]).reshape(-1, width)
                    p = 1 / (1 + np.exp(np.clip(difference @ w, -50, 50)))  # chance given to the wrong order
                    curve = (difference * (p * (1 - p))[:, None]).T @ difference
                    total += np.concatenate([[len(p)], difference.T @ p, curve.ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

        total = np.sum([r["sums"] for r in blocks.mapInArrow(sums, "sums array<double>").collect()], axis=0)
        gradient = -total[1 : 1 + width] / total[0] + RIDGE * w
        hessian = total[1 + width :].reshape(width, width) / total[0] + RIDGE * np.eye(width)
        step = np.linalg.solve(hessian, gradient)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return w


def _margin(weights: np.ndarray, threshold: float = 0.0) -> Column:
    products = F.zip_with("x", F.array(*[F.lit(float(w)) for w in weights]), lambda x, w: x * w)
    return F.aggregate(products, F.lit(-threshold), lambda total, p: total + p)


def fit_ranking(labelled: DataFrame) -> Ranking | None:
    """Weights and threshold from all rows (_id, x, quality); None unless both labels occur."""
    n_good, n_bad = labelled.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    if not n_good or not n_bad:
        return None
    width = len(labelled.select("x").first()[0])
    weights = _fit_weights(_pair_blocks(labelled, n_good, n_bad).checkpoint(), width)
    between = (n_bad - 0.5) / (n_good + n_bad - 1)  # halfway from the last place of the bad share to the next
    threshold = exact_quantiles_global(labelled.select(_margin(weights).alias("margin")), "margin", [between]).first()["q0"]
    return Ranking(weights, float(threshold))


def score_documents(
    documents: DataFrame,
    labels: DataFrame,
    train: Column | None = None,
    sample_rows: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1, others ignored). ``train`` says,
    over the id column, which labels may be learned from; by default those whose id's
    checksum leaves a remainder other than 1 by 3. All of them fit the weights, or the
    first ``sample_rows`` in hash order if that is given. Null and empty texts are scored as empty ones; null ids
    are held out. Unless both labels occur, every score is 0.5.
    """
    work_root(documents.sparkSession)
    fold = F.crc32(F.col("_id").cast("string")) % 3
    usable = F.coalesce(fold != 1 if train is None else train, F.lit(False))
    rows = documents.select(F.col(id_col).alias("_id"), F.array(*features(text_measures(F.col(text_col)))).alias("x")).checkpoint()
    known = labels.filter("quality in (0, 1)").select(F.col("doc_id").alias("_id"), "quality").filter(usable)
    labelled = rows.join(known, "_id")
    if sample_rows is not None:
        labelled = labelled.orderBy(F.xxhash64("_id"), "quality").limit(sample_rows)
    fitted = fit_ranking(labelled.checkpoint())
    score = F.lit(0.5) if fitted is None else 1 / (1 + F.exp(-_margin(*fitted)))
    return rows.select(F.col("_id").alias(id_col), (~usable).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
