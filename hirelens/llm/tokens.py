"""Token ids and token counts of whole texts, by a stored tokenizer definition.

Encoding cost is dominated by the tokenizer's per-text normalisation, so where a
tokenizer treats white space only as a separator, every distinct word of a batch is
encoded once and its ids are reused wherever the word occurs; words of plain Latin
letters go straight to the tokenizer's merge model. Other tokenizers encode the texts
themselves, long ones in segments cut before a single space, where no token can span.
"""

from __future__ import annotations

import functools
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.words import split_words

BATCH_BYTES = 8 << 20
SEGMENT_CHARS = 1 << 20
CACHED_WORDS = 300_000
# Letters that lower-casing maps one to one and composition leaves as they are.
_LETTERS = "A-Za-zÀ-ÖØ-Þà-öø-þß"
_PLAIN = f"^(?P<core>[{_LETTERS}]+)(?P<tail>[.,;:!?*#$%&]*)$"
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes Arrow text columns with one tokenizer definition (the text of its .json file)."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._cache: dict[str, bytes] = {}
        sample = "Don't stop, été 12 a-b"
        parts = [i for w in sample.split() for i in self._ids([w])[0]]
        self._by_word = parts == self._ids([f" {sample}\n"])[0] and not self._ids([" \n\t\x0b\x0c\r"])[0]
        self._plain: dict[int, str] = {}
        if self._by_word:
            self._plain = self._letter_map()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letter_map(self) -> dict[int, str]:
        """What the tokenizer's own preparation makes of each plain letter; empty if words need more."""
        letters = [chr(c) for c in range(0x250) if re.fullmatch(f"[{_LETTERS}]", chr(c))]
        prepared = {}
        for c in letters:
            text = self._tokenizer.normalizer.normalize_str(c) if self._tokenizer.normalizer else c
            parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(text) if self._tokenizer.pre_tokenizer else []
            if len(parts) != 1:
                return {}
            prepared[ord(c)] = parts[0][0]
        probe = ["".join(letters[i : i + 9]) for i in range(0, len(letters), 9)]
        same = all(self._by_model(w.translate(prepared)) == ids for w, ids in zip(probe, self._ids(probe), strict=True))
        word, tail, both = self._ids(["word", "?!*", "word?!*"])  # is a word's punctuation a token of its own?
        same = same and word + tail == both
        return prepared if same else {}

    def _by_model(self, prepared: str) -> list[int]:
        return [t.id for t in self._tokenizer.model.tokenize(prepared)]

    def _encode_words(self, words: pa.Array) -> list[bytes]:
        """Each word's ids, as little-endian unsigned 32-bit numbers."""
        if not self._plain:
            return [_pack(ids) for ids in self._ids(_strings(words))]
        parts = pc.extract_regex(words, _PLAIN)
        plain = pc.is_valid(parts)
        cores = _strings(pc.struct_field(parts, "core").filter(plain), self._plain)
        tails = pc.struct_field(parts, "tail").filter(plain).dictionary_encode()
        ends = [_pack(ids) for ids in self._ids(tails.dictionary.to_pylist())]
        cache, room = self._cache, CACHED_WORDS - len(self._cache)
        new = {core: _pack(self._by_model(core)) for core in set(cores).difference(cache)}
        found = [(cache.get(core) or new[core]) + ends[tail] for core, tail in zip(cores, tails.indices.to_pylist(), strict=True)]
        cache.update(itertools.islice(new.items(), max(0, room)))
        if len(found) == len(words):
            return found
        rest = iter([_pack(ids) for ids in self._ids(_strings(words.filter(pc.invert(plain))))])
        found = iter(found)
        return [next(found) if p else next(rest) for p in plain.to_pylist()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, starts): ``ids[starts[i]:starts[i + 1]]`` are text i's token ids; null counts as empty."""
        if self._by_word:
            words = split_words(texts)
            packed = self._encode_words(words.vocabulary)
            lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            first = np.concatenate([[0], np.cumsum(lengths)])
            ids = np.frombuffer(b"".join(packed), "<u4")
            sizes = lengths[words.codes]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(ends[-1]) + np.repeat(first[words.codes] - ends[:-1], sizes)
            return ids[at], ends[words.starts]
        segments, owner = [], []
        for i, text in enumerate(texts.to_pylist()):
            for part in safe_segments(text or ""):
                segments.append(part)
                owner.append(i)
        ids = self._ids(segments)
        counts = np.bincount(np.array(owner, np.int64), [len(x) for x in ids], len(texts)).astype(np.int64)
        flat = np.fromiter((i for x in ids for i in x), "<u4", int(counts.sum()))
        return flat, np.concatenate([[0], np.cumsum(counts)])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        if not self._by_word:
            return np.diff(self.encode(texts)[1])
        words = split_words(texts)
        packed = self._encode_words(words.vocabulary)
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        sums = np.concatenate([[0], np.cumsum(lengths[words.codes])])
        return np.diff(sums[words.starts])


def _pack(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes() if len(ids) > 8 else b"".join([i.to_bytes(4, "little") for i in ids])


def _strings(words: pa.Array, letters: dict[int, str] | None = None) -> list[str]:
    """Python strings of an array of words (which hold no line feed), with letters replaced, by one conversion."""
    if not len(words):
        return []
    whole = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    joined = pc.binary_join(whole, "\n")[0].as_py()
    return (joined.translate(letters) if letters else joined).split("\n")


def safe_segments(text: str, size: int = SEGMENT_CHARS) -> Iterator[str]:
    """Cut a text before single spaces, about every ``size`` characters; joined, the parts give the text."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def balanced(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes.astype(np.int64)) // limit)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per definition and Python process, so that its cached words serve later tasks."""
    return Encoder(definition)


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file, read once on the driver and sent to the tasks (a few MB at most)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_counts(
    spark: SparkSession, documents: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    Only lengths leave the encoding function. Null and empty texts have 0 bytes and 0
    tokens; null and repeated ids are kept as they are; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, "text"):
            text = batch.column("text")
            n_bytes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            counted = pa.array(encoder(shared.value).count(text), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), n_bytes, counted], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
