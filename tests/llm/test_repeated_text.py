"""Repeated passages against a plain count of every string of the given length."""

import collections
import hashlib
import tempfile

import numpy as np
import pytest
from corpus_rows import ODD, prose, table

from hirelens.llm import queries, repeated_text
from hirelens.llm.repeated_text import matched, remove_repeats


def plain_removal(docs, length, keep_first):
    """(id, bytes, removed, runs, kept) with each string looked up in a table of all of them."""
    rows = [(i, (text or "").encode()) for i, text in docs]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0))
    count, first = collections.Counter(), {}
    for i, body in rows:
        for at in range(len(body) - length + 1):
            count[body[at : at + length]] += 1
            first.setdefault(body[at : at + length], (i, at))
    out = []
    for i, body in rows:
        gone = np.zeros(len(body) + 1, bool)
        for at in range(len(body) - length + 1):
            string = body[at : at + length]
            if first[string] != (i, at) if keep_first else count[string] > 1:
                gone[at : at + length] = True
        runs = int((np.diff(gone.astype(int)) == 1).sum() + gone[0])
        out.append((i, len(body), int(gone.sum()), runs, bytes(b for b, g in zip(body, gone, strict=False) if not g)))
    return sorted(out, key=str)


def corpus():
    """Made-up texts: copies, shared passages with different neighbours, periodic text, odd rows."""
    passage, other = prose(50, 90), prose(51, 60)
    docs = [(10 + i, f"{prose(i, 30)} {passage} {prose(100 + i, 25)}", "en") for i in range(12)]
    docs += [(30 + i, f"{other[: 200 + 11 * i]} {prose(200 + i, 20)} {other[i * 7 :]}", "en") for i in range(8)]
    docs += [(40, docs[0][1], "en"), (41, docs[0][1], "en"), (42, "é" * 900, "fr"), (43, "abc" * 300, "fr"), (44, passage + passage, "en")]
    return docs + [row for row in ODD if row != ODD[5]]


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("sorted_runs", [512, 1])
def test_equals_a_plain_search(spark, monkeypatch, keep_first, sorted_runs):
    """Also with the count by hash that takes over for very frequent anchors."""
    monkeypatch.setattr(repeated_text, "SORTED_RUNS", sorted_runs)
    docs = corpus()
    found = remove_repeats(table(spark, docs), 256, keep_first)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    got = sorted(((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found.collect()), key=str)
    assert got == plain_removal([d[:2] for d in docs], 256, keep_first)


def test_texts_longer_than_a_slice(monkeypatch):
    """Strings keep their anchors where hashing goes on in the next slice."""
    monkeypatch.setattr(repeated_text, "SLICE", 1000)
    body = prose(7, 900).encode()
    data = np.frombuffer(b"ab" + body + body, np.uint8)
    starts = np.array([0, 2 + len(body), len(data)])
    first, size, anchor, _ = repeated_text.marks(data, starts, 400)
    of = {}
    for f, s, a in zip(first.tolist(), size.tolist(), anchor.tolist(), strict=True):
        of.update({p: a for p in range(f, f + s)})
    assert sorted(of) == [*range(2 + len(body) - 399), *range(2 + len(body), len(data) - 399)]
    assert all(of[p] == of[p + len(body)] for p in range(2, 2 + len(body) - 399))


def test_matches_in_suffix_order():
    earlier, later = matched([(b"abcabcab", 6), (b"xabc", 2)], 3)
    assert earlier.tolist() == [False, False, False, True, True, True, False, True]
    assert later.tolist() == [True, True, True, True, False, False, False, False]


def test_repeated_rows_and_empty_tables(spark):
    text = prose(1, 200)
    rows = [(1, text, "en"), (1, text, "en"), (2, text, "en")]
    removed = {(r["doc_id"], r["n_removed"]) for r in remove_repeats(table(spark, rows)).collect()}
    assert removed == {(1, 0), (2, len(text))}
    assert remove_repeats(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least"):
        remove_repeats(table(spark, rows), 100)


def test_the_text_that_is_left_is_returned(spark):
    """Made-up texts that share a passage of over 50 words, once with a cut inside a character."""
    passage = prose(3, 90)
    docs = [(1, f"{prose(4, 9)} {passage}", "en"), (2, f"{passage} {prose(5, 9)}", "en"), (3, f"é{'b' * 500}", "fr"), (4, f"ĩ{'b' * 500}", "fr"), (5, None, "en")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table(spark, docs).write.parquet(f"{folder}/documents.parquet")
    left = {r["doc_id"]: r for r in queries.documents_without_repeats(spark, folder).collect()}
    want = {i: kept for i, _, _, _, kept in plain_removal([d[:2] for d in docs], 400, False)}
    assert {i: r["text"] for i, r in left.items()} == {i: kept.decode(errors="replace") for i, kept in want.items()}
    assert {i: r["kept_sha256"] for i, r in left.items()} == {i: hashlib.sha256(kept).hexdigest() for i, kept in want.items()}
    assert passage not in left[1]["text"] + left[2]["text"]
