"""Words and word shingles of Arrow text columns, as flat numpy arrays.

A word is a run of characters other than the six ASCII white-space characters. Each
distinct word of a batch is handled once; the texts then refer to it by code.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are text i's words, as places in ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """The words of each text; null and blank texts have none."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.combine_chunks()
    blank = pc.equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if blank.any():  # a blank text is split into one empty word
        flat = flat.filter(pa.array(~blank))
        first = np.concatenate([[0], np.cumsum(counts)])[:-1]
        counts = np.where(counts > 0, counts - blank[np.minimum(first, len(blank) - 1)], 0)
    coded = flat.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), np.concatenate([[0], np.cumsum(counts)]))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values over all 64 bits; each seed gives another function."""
    v = (values ^ np.uint64((seed * 0xD6E8FEB86659FD93) % (1 << 64))) * _MIX
    v ^= v >> np.uint64(32)
    v *= np.uint64(0xD6E8FEB86659FD93)
    v ^= v >> np.uint64(29)
    return v


def shingles(texts: pa.Array, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts): 64-bit hashes of each text's runs of ``width`` lower-cased words.

    A text of fewer words has one shingle of all its words; a text without words has
    none. Repeated shingles stay repeated.
    """
    words = split_words(texts)
    lowered = pc.utf8_lower(words.vocabulary).to_numpy(zero_copy_only=False).astype(object)
    hashed = pd.util.hash_array(lowered, categorize=False) if len(lowered) else np.empty(0, np.uint64)
    flat = np.concatenate([hashed[words.codes], np.zeros(width, np.uint64)])
    counts = np.diff(words.starts)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(starts[-1]) + np.repeat(words.starts[:-1] - starts[:-1], sizes)
    left = np.repeat(words.starts[1:], sizes) - at  # words from here to the text's end
    total = np.zeros(len(at), np.uint64)
    for k in range(width):
        total += np.where(left > k, flat[at + k] * _STEP[k % SHINGLE_WORDS] + np.uint64(k), np.uint64(0))
    return mixed(total), starts
