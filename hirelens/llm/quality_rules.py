"""Rule filters whose strictness is chosen by risk control on labelled documents.

Each level holds one cutoff per rule, from lax to strict; a document fails a level if
any of its ratios exceeds that level's cutoff. For each stratum the levels are tested
in order on documents labelled good: a level counts as safe while the exact binomial
probability of seeing so few false rejections, were the true rate ``max_false_rejection``,
stays within the stratum's share of ``risk``. Testing in a fixed order and stopping at
the first unsafe level needs no further correction inside a stratum; the strata with
labels share ``risk`` equally. So with probability 1 - risk the levels cost no stratum more
than ``max_false_rejection`` of its good documents. Among safe levels, the laxest that
rejects the most labelled bad documents wins. Where no level is shown to be safe, because
good documents fail even the laxest or labels are too few, only the base rules reject.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.measures import text_measures
from hirelens.sources.store import work_root

#: Cutoffs by level, from lax to strict; a ratio above its cutoff fails the level.
CUTOFFS = {
    "symbols_per_word": (1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1),
    "capitals_per_char": (0.9, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3),
    "marks_per_word": (1.5, 1.0, 0.7, 0.5, 0.3, 0.2, 0.1),
    "duplicate_lines": (0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2),
    "repeated_words": (0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2),
}
LEVELS = len(CUTOFFS["symbols_per_word"])
MIN_WORDS = 50
BROADCAST_STRATA = 100_000


def _ratios(m: Column) -> dict[str, Column]:
    over = lambda a, b: m[a] / F.greatest(m[b], F.lit(1))
    return {
        "symbols_per_word": over("n_symbols", "n_words"),
        "capitals_per_char": over("n_upper", "word_chars"),
        "marks_per_word": over("n_marks", "n_words"),
        "duplicate_lines": over("n_dup_lines", "n_lines"),
        "repeated_words": over("n_repeat_words", "n_words"),
    }


def base_failed(m: Column) -> Column:
    """Fewer than 50 words, or more than half of the words in repeated three-word runs."""
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def failed_level(m: Column) -> Column:
    """The laxest level (from 1) that a document fails; one more than the last if it passes all."""
    level = lambda ratio, cutoffs: F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda c: ratio <= c)) + 1
    return F.least(*[level(ratio, CUTOFFS[name]) for name, ratio in _ratios(m).items()])


def _log_factorial(n: Column) -> Column:
    """Stirling's series at n + 8, stepped back to n; exact to about ten digits."""
    x = n + 8.0
    series = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return series - sum((F.log(n + float(k)) for k in range(1, 9)), F.lit(0.0))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, rate), for k up to n * rate; 1 beyond, where no bound can hold.

    The terms fall from k downwards, so the sum ends where they no longer count: after
    at most forty standard deviations.
    """
    k, n = k.cast("double"), n.cast("double")
    log_term = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    steps = F.least(k, F.lit(50.0) + 40 * F.sqrt(n * rate)).cast("int")
    down = (1 - rate) / rate
    start = F.struct(F.exp(log_term).alias("term"), F.exp(log_term).alias("total"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (k - i + 1) * down / (n - k + i)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    tail = F.aggregate(F.when(steps >= 1, F.sequence(F.lit(1), steps)).otherwise(F.array().cast("array<int>")), start, add)["total"]
    return F.when(k <= n * rate, F.least(tail, F.lit(1.0))).otherwise(1.0)


def safe_levels(labelled: DataFrame, max_false_rejection: float, risk: float) -> DataFrame:
    """(stratum, level): the level in force for each stratum with labels, 0 where none is safe.

    ``labelled`` has ``stratum``, ``good`` (boolean) and ``failed_level``, null for
    documents that the base rules reject and that no level is judged by. It is reduced to
    counts by stratum before anything else.
    """
    levels = range(1, LEVELS + 1)
    counts = labelled.groupBy("stratum").agg(
        F.count_if(F.col("good") & F.col("failed_level").isNotNull()).alias("n_good"),
        *[F.count_if(F.col("good") & (F.col("failed_level") <= j)).alias(f"lost_{j}") for j in levels],
        *[F.count_if(~F.col("good") & (F.col("failed_level") <= j)).alias(f"caught_{j}") for j in levels],
    )
    counts = counts.checkpoint()
    share = risk / max(1, counts.count())
    tests = counts.select(
        "stratum",
        "n_good",
        F.explode(F.array(*[F.struct(F.lit(j).alias("level"), F.col(f"lost_{j}").alias("lost"), F.col(f"caught_{j}").alias("caught")) for j in levels])).alias("t"),
    )
    chance = binomial_tail(F.col("t.lost"), F.col("n_good"), max_false_rejection)
    tests = tests.select("stratum", "t.*", (chance <= share).alias("safe"))
    upto = Window.partitionBy("stratum").orderBy("level")
    safe = tests.withColumn("safe", F.min("safe").over(upto))
    best = F.max(F.when(F.col("safe"), F.struct("caught", (-F.col("level")).alias("laxest"))))
    return safe.groupBy("stratum").agg(F.coalesce(-best["laxest"], F.lit(0)).alias("level"))


def with_verdict(
    documents: DataFrame, labels: DataFrame, id_col: str, stratum_col: str, max_false_rejection: float, risk: float
) -> DataFrame:
    """Add ``_kept`` to rows that carry ``_m``, the text's measures."""
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    marked = documents.select(
        F.col(id_col).alias("_id"), stratum.alias("stratum"), F.when(~base_failed(F.col("_m")), failed_level(F.col("_m"))).alias("failed_level")
    )
    known = labels.filter("quality in (0, 1)").groupBy(F.col("doc_id").alias("_id")).agg((F.min("quality") == 1).alias("good"))
    levels = safe_levels(marked.join(known, "_id"), max_false_rejection, risk).checkpoint()
    strata = levels.select(F.col("stratum").alias("_stratum"), F.col("level").alias("_level"))
    if strata.count() <= BROADCAST_STRATA:
        strata = F.broadcast(strata)
    joined = documents.withColumn("_stratum", stratum).join(strata, "_stratum", "left")
    # One comparison of both sides: were the base rules a condition of their own, Spark
    # would test them before the join as well, and so measure every text once more.
    passed = F.when(base_failed(F.col("_m")), F.lit(0)).otherwise(failed_level(F.col("_m")))
    return joined.withColumn("_kept", passed > F.coalesce("_level", F.lit(0))).drop("_stratum", "_level")


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """One row per document: its id, word and repeat counts, ``base_failed`` and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored; a
    document with both counts as bad). Null texts count as empty and fail the base rules;
    null strata form a stratum of their own. Without labels only the base rules reject.
    Rows with null or repeated ids are judged like any other.
    """
    work_root(documents.sparkSession)
    measured = documents.select(
        F.col(id_col).alias("_id"), F.col(stratum_col).alias("_lang"), text_measures(F.col(text_col)).alias("_m")
    ).checkpoint()
    judged = with_verdict(measured, labels, "_id", "_lang", max_false_rejection, risk)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(
        F.col("_id").alias(id_col), *[F.col("_m")[c].alias(c) for c in counts], base_failed(F.col("_m")).alias("base_failed"), F.col("_kept").alias("kept")
    )


def kept_documents(documents: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, risk: float = 0.05) -> DataFrame:
    """The documents that :func:`judge_documents` keeps, with their columns.

    The texts are measured twice instead of being shuffled or stored with their counts.
    """
    work_root(documents.sparkSession)
    measured = documents.withColumn("_m", text_measures(F.col("text")))
    return with_verdict(measured, labels, "doc_id", "lang", max_false_rejection, risk).filter("_kept").select(*documents.columns)
