import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_rows import ODD, prose, table
from hirelens.llm import packing, tokens

CAPACITY = 64


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def library_ids(path, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_library_ids(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = [t for _, t, _ in ODD] + ["Don't, DON'T!! x=1 a<|endoftext|>b  c", "ÀÉÎ ñandú Straße?! 12,5%", "a.b... ,,, ***"]
    ids, starts = tokens.Encoder(tokens.tokenizer_definition(path)).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == library_ids(path, texts)


@given(st.text(alphabet=st.sampled_from("aB é.,'!<|>\n\t1ßİΣ́ "), max_size=40))
@settings(max_examples=200, deadline=None)
def test_word_cache_changes_no_count(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder = tokens.encoder(tokens.tokenizer_definition(path))
    assert encoder.count(pa.array([text])).tolist() == [len(encoder._ids([text])[0])]


def test_segments_join_to_the_text():
    text = "ab  cd ef\n gh" * 50 + "x" * 90 + " y z"
    parts = list(tokens.safe_segments(text, 30))
    assert "".join(parts) == text and len(parts) > 5
    assert all(p[0] == " " and p[1] != " " for p in parts[1:])


def test_token_counts(spark, path):
    got = tokens.token_counts(spark, table(spark, ODD), path, limit=100).collect()
    want = Counter(
        (i, len((t or "").encode()), len(ids), len(ids) > 100) for (i, t, _), ids in zip(ODD, library_ids(path, [t for _, t, _ in ODD]))
    )
    assert Counter(map(tuple, got)) == want


@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 300), max_size=20))
@settings(max_examples=200, deadline=None)
def test_plan_is_best_fit_decreasing_and_gapless(histogram):
    filled = Counter()
    offsets = {}
    for p in packing.plan_sequences(histogram.items(), CAPACITY):
        for k in range(p.pieces):
            sequence, offset = p.first_sequence + k // p.per_sequence, p.offset + k % p.per_sequence * p.length
            assert offsets.get(sequence, 0) == offset
            offsets[sequence] = offset + p.length
            filled[p.length] += 1
    assert filled == Counter(histogram) and all(v <= CAPACITY for v in offsets.values())
    rooms = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else CAPACITY) - length)
    assert len(offsets) == len(rooms)


def test_packing_places_every_token_once(spark, path):
    rows = ODD + [(100 + i, prose(i, i % 40), "en") for i in range(200)]
    got = packing.pack_documents(spark, table(spark, rows), path, CAPACITY).toPandas()
    want = Counter()
    for (i, _, _), ids in zip(rows, library_ids(path, [t for _, t, _ in rows])):
        ids = [*ids, 1]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            part = np.array(ids[start : start + CAPACITY], "<u4")
            want[i, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    got["doc_id"] = got["doc_id"].astype(object).where(got["doc_id"].notna(), None)
    assert Counter(map(tuple, got[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist())) == want
    got = got.sort_values(["sequence_id", "offset"])
    ends = got["offset"] + got["length"]
    assert (ends.groupby(got["sequence_id"]).shift(fill_value=0) == got["offset"]).all() and ends.max() <= CAPACITY


def test_empty_tables(spark, path):
    empty = table(spark, [])
    assert packing.pack_documents(spark, empty, path).count() == 0
    assert tokens.token_counts(spark, empty, path).count() == 0
