"""Operators checked against brute-force Python versions on small built inputs."""

import random

import numpy as np
from pyspark.sql import functions as F

from hirelens.operators.fuzzy import near_duplicate_pairs
from hirelens.operators.graph import connected_components
from hirelens.operators.ordering import dense_ids, first_per_key, first_rows, place_ids
from hirelens.operators.quantiles import exact_quantiles, exact_quantiles_global
from hirelens.operators.terms import match_terms


def test_first_per_key_takes_earliest_and_handles_copies(spark):
    rows = [("u1", "b2", 0, "late"), ("u1", "b1", 5, "early"), ("u1", "b1", 5, "early"), ("u2", "b3", 1, "only"), ("u3", "b1", 9, None)]
    df = spark.createDataFrame(rows, "job_url string, batch string, position long, title string")
    got = {r.job_url: r.title for r in first_per_key(df, ["job_url"], ["batch", "position"]).collect()}
    assert got == {"u1": "early", "u2": "only", "u3": None}


def test_dense_ids_follow_global_order_across_buckets(spark):
    rnd = random.Random(7)
    rows = [(f"b{rnd.randint(0, 4)}", p, rnd.randint(0, 3)) for p in range(300)]
    rows = list({(b, p): (b, p, i) for b, p, i in rows}.values())
    df = spark.createDataFrame(rows, "batch string, position long, idx int")
    got = dense_ids(df, "batch", "position", ("idx",), id_col="id", start=10, bucket_rows=16).collect()
    expected = {(b, p, i): n + 10 for n, (b, p, i) in enumerate(sorted(rows))}
    assert {(r.batch, r.position, r.idx): r.id for r in got} == expected


def test_wide_rows_are_picked_and_numbered_in_place(spark):
    """Made-up rows: some share their place, as copies or with other keys, and some lack a part of it."""
    rnd = random.Random(5)
    rows = [(f"u{rnd.randint(0, 150)}", f"b{rnd.randint(0, 3)}", p, f"text {p}") for p in range(400)]
    odd = [*rows[:9], ("u1", "b1", 70, "x"), ("v1", "b1", 70, "y"), ("v2", "b1", 70, "z"), ("u2", "b0", None, "n"), ("v3", None, 3, "m"), (None, "b2", 63, "k"), ("v4", "b0", -2, "o")]
    for given in (rows, rows + odd):
        df = spark.createDataFrame(given, "job_url string, batch string, position long, body string")
        first = first_rows(df, ["job_url"], ["batch", "position"])
        want = first_per_key(df, ["job_url"], ["batch", "position"])
        assert sorted(map(str, first.collect())) == sorted(map(str, want.collect()))
        placed = sorted(((r.batch, r.position) for r in want.collect() if r.batch and r.position is not None))
        got = sorted((r.id, r.batch, r.position) for r in place_ids(want, "batch", "position", start=7).collect())
        assert got == [(i + 7, *place) for i, place in enumerate(placed)]


def test_wide_rows_stay_in_their_partitions(spark):
    """Made-up rows in four partitions: only their places are shuffled, not the rows."""
    rows = [(f"u{p % 90}", "b", p, p // 25) for p in range(100)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "job_url string, batch string, position long, part int")
    for found, n in ((first_rows(df, ["job_url"], ["batch", "position"]), 90), (place_ids(df, "batch", "position"), 100)):
        parts = found.select("part", F.spark_partition_id().alias("now")).collect()
        assert len(parts) == n and all(r.part == r.now for r in parts)


def test_exact_quantiles_match_linear_interpolation(spark):
    rnd = np.random.default_rng(3)
    groups = {"small": rnd.normal(100, 10, 7), "big": np.concatenate([rnd.integers(0, 50, 400), [25] * 300]).astype(float), "one": np.array([5.0])}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=1000).collect()}
    assert set(got) == {"small", "big", "one"}
    for g, vals in groups.items():
        want = np.quantile(vals, probs, method="linear")
        assert got[g].n == len(vals)
        assert np.allclose([got[g][f"q{i}"] for i in range(len(probs))], want)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(70)] + [(100, 101), (101, 102), (102, 103)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comps.values() for n in members}
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == want


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicate_pairs_match_all_pairs_check(spark):
    names = ["acme inc", "acme inc.", "acme", "acne inc", "zeta labs", "zeta lab", "é corp", "e corp", "ab", "a", ""]
    rnd = random.Random(5)
    rows = [(i, f"blk{rnd.randint(0, 2)}", rnd.choice(names)) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id long, blk string, name string")
    got = {(r.id_a, r.id_b): r.distance for r in near_duplicate_pairs(df, "id", ["blk"], "name", 2).collect()}
    want = {}
    for i, bi, ni in rows:
        for j, bj, nj in rows:
            if i < j and bi == bj and _lev(ni, nj) <= 2:
                want[(i, j)] = _lev(ni, nj)
    assert got == want


def test_match_terms_agrees_with_python_regex(spark):
    import regex

    vocab = ["SQL", "Python", "R", "Power BI", "C++", "C#", ".NET", "Node.js", "A/B Testing", "Go", "Excel", "Excel VBA"]
    texts = [
        "python, sql and R&D",
        "MySQL, GitHub, PowerBI",
        "Power BI and power  bi, C++ c# .net asp.net Node.js",
        "a/b testing; Golang go; EXCEL VBA",
        "C++11 and C++ ",
        "",
        "ÉR r_ R",
    ]
    v = spark.createDataFrame([(t, i + 1) for i, t in enumerate(vocab)], "term string, term_order int")
    d = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.skills for r in match_terms(d, "id", "text", v).collect()}
    for i, t in enumerate(texts):
        want = [
            term
            for term in vocab
            if regex.search(r"(?<![\p{L}\p{N}_])" + regex.escape(term.lower()) + r"(?![\p{L}\p{N}_])", t.lower())
        ]
        assert got[i] == want, (t, got[i], want)


def test_exact_quantiles_of_every_small_group_size(spark):
    rnd = np.random.default_rng(4)
    groups = {n: rnd.integers(0, 30, n).astype(float) for n in [*range(1, 41), 20_000, 30_001]}
    df = spark.createDataFrame([(g, float(v)) for g, vals in groups.items() for v in vals] + [(None, 1.0)], "g int, v double")
    probs = [0.25, 0.5, 0.75, 0.05, 0.99]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    assert got[None].q1 == 1.0
    for n, vals in groups.items():
        assert np.allclose([got[n][f"q{i}"] for i in range(len(probs))], np.quantile(vals, probs, method="linear")), n


def test_exact_quantiles_global(spark):
    rnd = np.random.default_rng(9)
    vals = np.concatenate([rnd.integers(0, 1000, 500), [77] * 200]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    row = exact_quantiles_global(df, "v", probs, accuracy=1000).first()
    assert row.n == len(vals)
    assert np.allclose([row[f"q{i}"] for i in range(len(probs))], np.quantile(vals, probs, method="linear"))
    empty = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles_global(empty, "v", [0.5]).count() == 0
