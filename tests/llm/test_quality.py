import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_rows import ODD, prose, table
from hirelens.llm import quality_ranking, quality_rules
from hirelens.llm.measures import text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    draw = random.Random(1)
    few = ["".join(draw.choices(["a ", "b ", "c\n", "#x ", "é\t"], k=draw.randint(0, 60))) for _ in range(300)]
    rows = ODD + [(i, t, "en") for i, t in enumerate(few)]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = table(spark, rows).select("text", text_measures(F.col("text")).alias("m")).collect()
    for text, m in got:
        assert tuple(m[n] for n in names) == counted(text), text


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, 0.05) for n in (1, 7, 40, 400, 1000) for k in range(int(n * 0.05) + 1)]
    got = spark.createDataFrame(cases, "k long, n long, p double").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("t"))
    for k, n, tail in got.collect():
        exact = sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        assert math.isclose(tail, exact, rel_tol=1e-8), (k, n)


def labelled(n=600):
    """Plain prose labelled good, prose full of symbols labelled bad; a few good ones have some symbols."""
    rows, labels = [], []
    for i in range(n):
        bad = i % 4 == 0
        text = prose(i, 70)
        if bad:
            text = text.replace(" ", "$$$ ")
        elif i % 50 == 1:
            text = text.replace(" ", "* ", 10)
        rows.append((i, text, "en" if i % 3 else "xx"))
        labels.append((i, int(not bad)))
    return rows, labels


def test_rules_reject_bad_documents_and_bound_false_rejections(spark):
    rows, labels = labelled()
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    judged = quality_rules.judge_documents(table(spark, rows), known).collect()
    quality = dict(labels)
    assert all(r["kept"] == bool(quality[r["doc_id"]]) for r in judged)
    kept = quality_rules.kept_documents(table(spark, rows), known)
    assert kept.columns == table(spark, rows).columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, q in labels if q}


def test_a_level_that_loses_good_documents_is_not_used(spark):
    rows, labels = labelled()
    known = spark.createDataFrame([(i, 1) for i, _ in labels], "doc_id long, quality int")
    judged = quality_rules.judge_documents(table(spark, rows), known).collect()
    assert all(r["kept"] for r in judged)


def test_a_language_is_not_judged_by_the_labels_of_others(spark):
    """Good documents of a small language are full of symbols; another language has no labels."""
    rows, labels = [(i, t, "en") for i, t, _ in labelled(1200)[0]], labelled(1200)[1]
    small = [(5000 + i, prose(5000 + i, 70).replace(" ", "$$$ "), "xx" if i < 15 else "yy") for i in range(20)]
    labels += [(i, 1) for i, _, lang in small if lang == "xx"]
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    judged = {r["doc_id"]: r["kept"] for r in quality_rules.judge_documents(table(spark, rows + small), known).collect()}
    assert all(judged[i] for i, _, _ in small)
    assert not any(judged[i] for i, q in labels if not q)


def test_without_labels_only_base_rules_reject(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge_documents(table(spark, ODD), none).collect()
    assert len(judged) == len(ODD) and all(r["kept"] == (not r["base_failed"]) for r in judged)
    assert sum(r["kept"] for r in judged) == 4
    assert quality_rules.judge_documents(table(spark, []), none).count() == 0


def test_scores_rank_held_out_documents(spark):
    rows, labels = labelled()
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    scored = quality_ranking.score_documents(table(spark, rows + ODD), known)
    quality = dict(labels)
    scored = [r for r in scored.collect() if r["doc_id"] is None or r["doc_id"] in quality]
    held = [r for r in scored if r["held_out"] and r["doc_id"] is not None and r["doc_id"] > 9]
    assert len(held) > 100
    assert np.mean([r["predicted"] == quality[r["doc_id"]] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_scores_without_both_labels(spark):
    known = spark.createDataFrame([(5, 1)], "doc_id long, quality int")
    assert {r["score"] for r in quality_ranking.score_documents(table(spark, ODD), known).collect()} == {0.5}


def test_a_bounded_sample_is_the_same_however_rows_are_spread(spark):
    rows, labels = labelled()
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = lambda parts: sorted((r["doc_id"], r["score"]) for r in quality_ranking.score_documents(table(spark, rows).repartition(parts), known, sample_rows=60).collect())
    few, many = scores(1), scores(12)
    assert len({score for _, score in few}) > 1
    assert np.allclose(few, many)


def test_scores_learn_from_every_label(spark):
    """The only bad documents come last by the hash of their ids, after 20,000 good ones."""
    ids = spark.range(10, 36_000).filter("crc32(cast(id as string)) % 3 != 1").orderBy(F.xxhash64("id"))
    ids = [r["id"] for r in ids.collect()]
    good, bad = "plain words in a row " * 12, "$$ ## || words " * 20
    last = set(ids[-200:])
    known = spark.createDataFrame([(i, int(i not in last)) for i in ids], "doc_id long, quality int")
    docs = known.select("doc_id", F.when(F.col("quality") == 1, good).otherwise(bad).alias("text"))
    scored = quality_ranking.score_documents(docs, known).join(known, "doc_id")
    assert len(ids) > 20_200 and scored.filter("predicted != quality").count() == 0
