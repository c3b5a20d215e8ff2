import random

import numpy as np
import pytest

from corpus_rows import ODD, prose, table
from hirelens.llm import decontamination, jaccard_join


def word_runs(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_copies(count=60, variants=6):
    rows, draw = [], random.Random(3)
    for i in range(count):
        words = prose(i, 90).split()
        for v in range(variants if i % 3 == 0 else 1):
            copy = list(words)
            for _ in range(v):
                copy[draw.randrange(len(copy))] = f"new{draw.randrange(99)}"
            rows.append((1000 + len(rows), " ".join(copy), "en"))
        if i % 5 == 0:
            rows.append((1000 + len(rows), " ".join(words), "en"))
    return rows


def brute_force(rows):
    sets = [word_runs(t) for _, t, _ in rows]
    links, parent = np.zeros(len(rows), int), list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            a, b = sets[i], sets[j]
            if (rows[i][1] or "") == (rows[j][1] or "") or a and b and len(a & b) / len(a | b) >= 0.8:
                links[i] += 1
                links[j] += 1
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return {rows[i][0]: (rows[root(i)][0], links[i]) for i in range(len(rows))}


@pytest.mark.parametrize("bucket_rows", [512, 4])
def test_join_matches_brute_force(spark, monkeypatch, bucket_rows):
    """With buckets of 4 rows, trees split and dense buckets are compared in blocks."""
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", bucket_rows)
    rows = near_copies()
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(table(spark, rows), recall=0.99999).collect()}
    assert got == brute_force(rows)


def test_default_recall_where_common_passages_fill_large_buckets(spark, monkeypatch):
    """Pairs just above the threshold whose other shingles are shared with hundreds of texts."""
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 64)
    draw, rows, count = random.Random(4), [], 4000
    passages = [prose(9000 + i, 40) for i in range(40)]
    for i in range(count):
        words = " ".join(draw.sample(passages, 6)).split()
        changed = words[:-25] + [f"new{i}x{k}" for k in range(25)]
        rows += [(2 * i, " ".join(words), "en"), (2 * i + 1, " ".join(changed), "en")]
    a, b = word_runs(rows[0][1]), word_runs(rows[1][1])
    assert 0.8 <= len(a & b) / len(a | b) < 0.82
    classes = {r["doc_id"]: r["class_id"] for r in jaccard_join.near_duplicates(table(spark, rows)).collect()}
    assert sum(classes[2 * i] == classes[2 * i + 1] for i in range(count)) >= 0.999 * count


def test_buckets_with_equal_members_are_compared_once(spark):
    leaves = [(1, 10), (2, 10), (2, 20), (1, 20), (1, 30), (3, 30), (1, 40), (2, 40), (3, 40)]
    table_of_leaves = spark.createDataFrame([(*leaf, 1) for leaf in leaves], "rep long, node long, blocks int")
    kept = jaccard_join._distinct_buckets(table_of_leaves).collect()
    assert sorted((r["rep"], r["node"]) for r in kept) == [(1, 10), (1, 30), (1, 40), (2, 10), (2, 40), (3, 30), (3, 40)]


def test_join_of_odd_rows(spark):
    got = sorted(map(tuple, jaccard_join.near_duplicates(table(spark, ODD)).collect()), key=str)
    assert got == sorted([(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0), (5, 5, 1), (5, 5, 1), (6, 6, 0), (None, None, 0), (8, 8, 0)], key=str)
    assert jaccard_join.near_duplicates(table(spark, [])).count() == 0


def test_one_document_of_each_class_stays(spark):
    rows = near_copies(12)
    kept = jaccard_join.one_of_each_class(table(spark, rows))
    assert kept.columns == table(spark, rows).columns
    assert {r["doc_id"] for r in kept.collect()} == {c for c, _ in brute_force(rows).values()}


def test_items_inside_long_documents(spark):
    items = [(i, prose(500 + i, 12 + i)) for i in range(30)] + [(30, None), (31, "too short"), (32, prose(500, 12)), (None, prose(777, 20))]
    rows = [*ODD, (50, "Too  short", "en")]
    for i in range(60):
        words = prose(i, 30 * (i + 1)).split()
        item = prose(500 + i % 30, 12 + i % 30).split()
        words[len(words) // 2 : 0] = item if i % 4 else item[: len(item) // 2]
        rows.append((100 + i, " ".join(words), "en"))
    rows.append((200, prose(777, 20), "en"))
    table_of_items = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for d, text, _ in rows:
        for i, item in items:
            runs = word_runs(item)
            if runs and len(runs & word_runs(text)) / len(runs) >= 0.8:
                want[d, i] = len(runs & word_runs(text)) / len(runs)
    for per_pass in (50_000, 7):
        found = decontamination.find_items(spark, table(spark, rows), table_of_items, items_per_pass=per_pass).collect()
        assert {(r[0], r[1]): pytest.approx(r[2]) for r in found} == want and len(found) == len(want)
    clean = decontamination.clean_documents(spark, table(spark, rows), table_of_items)
    assert {r["doc_id"] for r in clean.collect()} == {d for d, _, _ in rows} - {d for d, _ in want}


def test_no_items_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_items(spark, table(spark, ODD), none).count() == 0
    one = spark.createDataFrame([(1, prose(5))], "item_id long, text string")
    assert decontamination.find_items(spark, table(spark, []), one).count() == 0
