"""Whole-word vocabulary matching as a join, so cost does not grow with vocabulary size.

A term matches a text when it occurs ignoring case with no letter, digit or
underscore directly before its first or after its last character. Terms are
literal: ``+ # . /`` are ordinary characters.

Plan: every text position whose previous character is not a word character is a
candidate start. Each start emits the next ``M + 1`` characters (``M`` = longest
term) together with its *head*: the leading run of word characters, or the single
non-word character it starts with. A term can only occur where its own head equals
the candidate's head, so candidates meet terms through an equi-join on the head;
the survivors are checked with ``startswith`` and the after-boundary. The text is
scanned once, and the join keeps only the few candidates whose head is a term head.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import WORD_CHAR

_HEAD = r"^([\p{L}\p{N}_]+|.)"


def _head(c: Column) -> Column:
    return F.regexp_extract(c, "(?s)" + _HEAD, 1)


def prepare_vocabulary(vocab: DataFrame, term: str = "term", order: str = "term_order") -> DataFrame:
    """(term, term_order, lower-cased term, its head, its length) per vocabulary entry."""
    low = F.lower(F.col(term))
    return vocab.select(
        F.col(term).alias("_term"),
        F.col(order).alias("_order"),
        low.alias("_low"),
        _head(low).alias("_head"),
        F.length(low).alias("_len"),
    ).filter(F.col("_len") > 0)


def match_terms(
    docs: DataFrame,
    key: str,
    text_col: str,
    vocab: DataFrame,
    term: str = "term",
    order: str = "term_order",
    out: str = "skills",
) -> DataFrame:
    """One row per doc with ``out``: the matched terms, each once, in vocabulary order.

    Docs without a match get ``[]``.
    """
    terms = prepare_vocabulary(vocab, term, order)
    longest = terms.agg(F.max("_len")).first()[0] or 1
    pattern = r"(?s)(?<!" + WORD_CHAR + r")(?=(.{1," + str(longest + 1) + r"}))"
    windows = docs.select(
        F.col(key).alias("_key"),
        F.explode(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(pattern), 1)).alias("_w"),
    ).withColumn("_head", _head(F.col("_w")))
    after = F.substring(F.col("_w"), F.col("_len") + 1, F.lit(1))
    hits = (
        windows.join(terms, "_head")
        .filter(F.col("_w").startswith(F.col("_low")))
        .filter((after == "") | ~after.rlike("(?s)^" + WORD_CHAR))
        .groupBy("_key")
        .agg(F.array_sort(F.collect_set(F.struct("_order", "_term"))).alias("_m"))
        .select("_key", F.transform("_m", lambda s: s["_term"]).alias(out))
    )
    return (
        docs.select(F.col(key).alias("_key"))
        .join(hits, "_key", "left")
        .select(F.col("_key").alias(key), F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out))
    )
