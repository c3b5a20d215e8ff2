"""Ranked documents against a plain scoring of every document for every query."""

import collections
import math
import re

import numpy as np
from corpus_rows import ODD, prose, table

from hirelens.llm import lexical_search
from hirelens.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, most):
    counts = [(i, collections.Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = collections.Counter(k for _, c in counts for k in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            m = 50 + (50 * sum(c.values()) * n_docs) // total
            score = 0
            for term in set(terms(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                score += weight * ((10**9 * c[term]) // (1000 * c[term] + 20 * m))
            if score > 0:
                scored.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda r: (r[0], r[1], r[2] or 0))[:most], 1)]
    return sorted(out, key=lambda r: r[:2])


def ranking(spark, docs, items, **options):
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = rank_documents(spark, table(spark, docs), queries, **options)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2])


def test_equals_a_plain_scoring_with_ties_and_odd_rows(spark):
    words = prose(1, 40).split()
    draw = np.random.default_rng(3)
    docs = [(100 + i, " ".join(draw.choice(words, draw.integers(1, 60))), "en") for i in range(400)]
    docs += [(900 + i, docs[0][1], "en") for i in range(6)] + [row for row in ODD if row != ODD[5]]
    items = [(1, " ".join(words[:12])), (2, "É́ 日本語, ONE one"), (3, None), (4, ""), (5, "!?"), (6, "absent"), (7, docs[0][1])]
    expected = plain_ranking([d[:2] for d in docs], items, 20)
    assert ranking(spark, docs, items, most=20) == expected
    assert ranking(spark, docs, items, most=20, queries_per_pass=2) == expected


def test_many_small_trees_give_the_same_ranking(spark):
    """The bounds cut branches off in a task's later trees, never a document that belongs to the best."""
    draw = np.random.default_rng(4)
    words = prose(2, 200).split()
    chance = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(draw.choice(words, draw.integers(5, 80), p=chance / chance.sum())), "en") for i in range(3000)]
    items = [(i, " ".join(draw.choice(words, 6))) for i in range(12)]
    assert ranking(spark, docs, items, most=5) == plain_ranking([d[:2] for d in docs], items, 5)


def test_branches_are_cut_off():
    """With one strong match and many weak ones, most documents are never scored."""
    n = 4000
    document = np.repeat(np.arange(n), 2)
    term = np.stack([np.arange(n) % 40, 40 + np.arange(n) % 7], axis=1).ravel()
    tf = np.where(term == 3, 9, 1)
    tree = lexical_search.Tree(np.arange(n), np.full(n, 100), document, term, tf)
    best, offered = lexical_search.Best(5), []
    offer = best.offer
    best.offer = lambda scores, ids: (offered.extend(ids.tolist()), offer(scores, ids))
    tree.search(np.array([3, 41]), np.array([500, 10]), best)
    expected = sorted((i for i in range(n) if i % 40 == 3), key=lambda i: (i % 7 != 1, i))[:5]
    assert best.ids.tolist() == expected
    assert len(offered) < n / 4


def test_empty_tables(spark):
    assert ranking(spark, [], [(1, "word")]) == []
    assert ranking(spark, [(1, "word", "en")], []) == []
