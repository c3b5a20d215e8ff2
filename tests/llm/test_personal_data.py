import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_rows import ODD, prose, table
from hirelens.llm import personal_data as pii


@pytest.fixture(scope="module")
def field():
    return pii.standard_field()


def test_patterns():
    """All addresses and numbers are made up for the test."""
    text = "a.b@x.example.com, c@d 10.0.0.255 x 1.2.3.256; 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999; +1 23"
    found, failed = pii.pattern_spans(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("email", "a.b@x.example.com"),
        ("ip", "10.0.0.255"),
        ("card", "4111 1111-1111 1111"),
        ("phone", "+1 (555) 010-9999"),
    ]
    assert {("ip", "1.2.3.256"), ("card", "4111111111111112"), ("phone", "+1 23")} <= {(k, text[a:b]) for k, a, b in failed}


@given(st.text(alphabet="a@.-_ 1,", max_size=40))
@settings(max_examples=500, deadline=None)
def test_emails_are_the_leftmost_matches_of_one_pattern(text):
    whole = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    assert [(a, b) for k, a, b in pii.pattern_spans(text)[0] if k == "email"] == [m.span() for m in whole.finditer(text)]


def test_field_finds_held_out_spans(field):
    sentences = pii.labelled_sentences(300, seed=99)
    found = pii.find_spans([t for t, _ in sentences], field)
    want = {(i, a, b) for i, (_, spans) in enumerate(sentences) for _, a, b in spans}
    got = {(i, a, b) for i, (base, added) in enumerate(found) for _, a, b in base + added}
    assert len(want & got) / len(want) > 0.93 and len(want & got) / len(got) > 0.93


def test_ordinary_text_has_no_spans(field):
    texts = [prose(i) + f" {1990 + i}, {i} and 3.5 of {i * 1000}." for i in range(100)]
    assert all(not base and not added for base, added in pii.find_spans(texts, field))


def test_decoding_equals_trying_every_labelling(field):
    """Short made-up texts, decoded together, against the best of all label sequences."""
    texts = ["password: abc 12", "call 020 7946 now", "a b c", "key is x9y8", "", "+1 (555)"]
    rows = [pii._labels_of(t, [])[0] for t in texts]
    starts = np.cumsum([0, *map(len, rows)])
    got = pii.decode(field, np.array(sum(rows, []), np.int64), starts)
    for i, row in enumerate(rows):
        if not row:
            continue
        x = pii._inputs(np.array(row))
        score = x @ field.own
        score[1:] += x[:-1] @ field.before
        score[:-1] += x[1:] @ field.after
        value = lambda labels: sum(field.moves[a, b] + score[t, b] for t, (a, b) in enumerate(zip((0, *labels), labels)))
        best = max(itertools.product(range(len(pii.LABELS)), repeat=len(row)), key=value)
        assert value(best) == pytest.approx(value(got[starts[i] : starts[i + 1]].tolist()))


def test_leaving_out_proven_words_changes_no_label(field):
    """Mixtures of ordinary words and others, with runs of every length between them."""
    assert pii.quiet_reach(field) is not None
    draw = np.random.default_rng(8)
    telling = np.array(sum((pii._labels_of(t, [])[0] for t, _ in pii.labelled_sentences(80, seed=5)), []))
    for share in (0.02, 0.1, 0.5):
        shapes = np.where(draw.random(4000) < share, draw.choice(telling, 4000), 0)
        starts = np.unique([0, 4000, *draw.integers(0, 4000, 60)])
        assert (pii.label_words(field, shapes, starts) == pii.decode(field, shapes, starts)).all()


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("the password is Tr0ub4dor3xyz now", "Tr0ub4dor3xyz"),
        ("my password: correcthorse thanks", "correcthorse"),
        ("token: abcdefghijklmnopqrstuvwxyzabcd", "abcdefghijklmnopqrstuvwxyzabcd"),
        ("call 020 7946 0958 today", "020 7946 0958"),
        ("You can ring me on 0161 496 0123, after nine.", "0161 496 0123"),
        ("Our wifi passphrase: bluewhalesinging (guests too)", "bluewhalesinging"),
        ("I set the secret to be7ter4than0thers yesterday", "be7ter4than0thers"),
        ("phone 555-010-4477 or write", "555-010-4477"),
    ],
)
def test_hand_written_sentences(field, text, value):
    """Sentences written for the test, not made by the generator; all values are made up."""
    base, added = pii.find_spans([text], field)[0]
    assert [text[a:b] for _, a, b in base + added] == [value]


def test_hand_written_harmless_sentences(field):
    texts = [
        "The key to good bread is patience, and the secret is time.",
        "In 2019 we sold 1,200 units at $35.50 each, 12 more than in 2018.",
        "She gave a token of thanks; nobody had asked for a password before.",
        "Note: the museum opens at 10:30 and closes on 24 December 1999.",
        "Version 3.5.2 fixes 14 bugs, see chapter 7 on page 112.",
        "Donaudampfschifffahrtsgesellschaft is one long German word.",
    ]
    assert all(not base and not added for base, added in pii.find_spans(texts, field))


def test_documents(spark):
    mail = "\U0001f600 write to a@b.example.com or A@B.example.com"  # made up for the test
    rows = [*ODD, (9, mail, "en"), (10, "1" * 100_000, "en")]
    got = {r["doc_id"]: r for r in pii.personal_data(spark, table(spark, rows)).collect()}
    assert got[9]["n_email"] == 2 and got[9]["spans"] == "email:11:26,email:30:45"
    assert got[9]["base_sha256"] == hashlib.sha256(b"email:11:26,email:30:45").hexdigest()
    assert got[1]["spans"] == got[10]["spans"] == "" and got[1]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    masked = pii.masked_documents(spark, table(spark, rows))
    assert masked.schema == table(spark, rows).schema
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in masked.collect())
    assert texts == sorted((i or 0, (t or "").replace(mail, "\U0001f600 write to [EMAIL] or [EMAIL]")) for i, t, _ in rows)
    assert pii.personal_data(spark, table(spark, [])).count() == 0


def test_overlapping_spans_are_masked_once():
    assert pii.mask_text("abcdefgh", [("ip", 1, 4), ("card", 1, 3), ("phone", 3, 6)]) == "a[IP]gh"
