"""Find and mask personal data: exact patterns, and a conditional random field for the rest.

Email addresses, IPv4 addresses, card numbers and phone numbers in their usual forms are
found by patterns with checks. A linear-chain conditional random field over word shapes,
trained from a small table of labelled sentences, adds what has no fixed form, such as
passwords, access keys and phone numbers without a country code. It reads the shape of
every word of every text and decodes a whole batch together (Viterbi in numpy). Inside
long runs of ordinary words the weights themselves prove that nothing is labelled; only
the words around others need decoding, with the same result as decoding all of them.
"""

from __future__ import annotations

import functools
import hashlib
import random
import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.tokens import balanced
from hirelens.llm.words import split_words

KINDS = ("email", "ip", "card", "phone", "secret")
LABELS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_IN_PATTERNS = re.compile(r"[0-9@]")  # every match of a pattern holds one
_KEYWORDS = "password passwd passphrase passcode pwd pin token secret key apikey api_key api-key access_key credential credentials".split()
_ORDINARY = re.compile(r"[a-zà-öø-ÿ]{1,15}[.,;!?]?|[A-ZÀ-ÖØ-Þ][a-zà-öø-ÿ]{0,14}[.,;!?]?")

Span = tuple[str, int, int]


# --- patterns ------------------------------------------------------------------------


def _luhn(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if not 16 <= len(digits) <= 19:
        return False
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Per kind: a character that every match holds, the pattern, and the check of a match.
PATTERNS: dict[str, tuple[str, re.Pattern, Callable[[str], bool]]] = {
    "ip": (".", re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), lambda m: all(int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in m.split("."))),
    "card": ("", re.compile(r"[0-9](?:[\x20-]?[0-9])+"), _luhn),
    "phone": ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 8 <= sum(c.isdigit() for c in m) <= 15),
}


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their ``@`` outwards: a long text without spaces takes no longer than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """(found, failed): matches that pass their kind's check, by kind and place, and those that don't."""
    found, failed = list(_emails(text)), []
    for kind, (sign, pattern, check) in PATTERNS.items():
        if sign in text:
            for m in pattern.finditer(text):
                (found if check(m[0]) else failed).append((kind, m.start(), m.end()))
    return found, failed


# --- labelled sentences ----------------------------------------------------------------


def labelled_sentences(n: int = 600, seed: int = 7) -> list[tuple[str, list[Span]]]:
    """Made-up sentences with the spans of made-up personal data in them, and with harmless numbers."""
    draw = random.Random(seed)
    pick = lambda letters, a, b: "".join(draw.choice(letters) for _ in range(draw.randint(a, b)))
    low, digit, hexa = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"
    key = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    word = lambda: pick(low, 2, 12) + draw.choice(["", "", "", ",", "."])
    shout = lambda: pick(low.upper(), 2, 16) + draw.choice(["", "!!", "."])

    def mixed() -> str:
        """Letters with digits strewn in, as people make passwords."""
        return "".join(pick(low + low.upper(), 1, 4) + pick(digit, 1, 2) for _ in range(draw.randint(2, 4))) + pick(low, 0, 4)

    def card() -> str:
        start = pick(digit, 15, 15)
        number = next(start + d for d in digit if _luhn(start + d))
        return draw.choice([number, " ".join(number[i : i + 4] for i in range(0, 16, 4))])

    personal = {
        "email": lambda: ("", f"{pick(low, 3, 9)}.{pick(digit, 1, 2)}@{pick(low, 3, 8)}.{pick(low, 2, 7)}.com", ""),
        "ip": lambda: ("", ".".join(str(draw.randint(0, 255)) for _ in range(4)), ""),
        "card": lambda: ("", card(), ""),
        "phone": lambda: draw.choice(
            [
                ("", f"{draw.choice(['+1 ', '+44 ', ''])}({pick(digit, 3, 3)}) {pick(digit, 3, 3)}-{pick(digit, 4, 4)}", ""),
                ("", f"0{pick(digit, 2, 3)} {pick(digit, 3, 4)} {pick(digit, 4, 4)}", ""),
                ("", f"{pick(digit, 3, 3)}-{pick(digit, 3, 3)}-{pick(digit, 4, 4)}", ""),
            ]
        ),
        "secret": lambda: draw.choice(
            [
                ("password=", pick(hexa, 10, 24), ""),
                ('token = "', pick(hexa, 24, 48), '"'),
                ("key: ", pick(low + digit + low.upper(), 24, 40) + "7q", ""),
                ("", "AK" + pick(key, 17, 18) + "7", ""),
                ("", "AK" + pick(key[:26], 18, 18), ""),
                (f"{draw.choice(_KEYWORDS)}: ", pick(low, 7, 34), ""),
                (f"{draw.choice(_KEYWORDS)} {draw.choice(['is', 'was', 'for it is', '='])} ", mixed(), ""),
                (f"{draw.choice(_KEYWORDS)}{draw.choice([': ', ' '])}", mixed(), ""),
            ]
        ),
    }
    harmless = [
        lambda: str(draw.randint(1, 2100)),
        lambda: f"{draw.randint(1, 12)}.{draw.randint(0, 9)}",
        lambda: f"{draw.randint(1990, 2030)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
        lambda: f"${draw.randint(1, 99)},{pick(digit, 3, 3)}",
        lambda: f"{pick(low, 1, 3)}={draw.randint(0, 99)}",
        lambda: "= " + pick(low, 2, 9),
        lambda: f"https://{pick(low, 4, 8)}.example/{pick(low, 2, 6)}/{draw.randint(1, 999)}",
        lambda: " ".join(shout() for _ in range(5)),
        lambda: pick(digit, 5, 9),
        lambda: pick(low, 3, 6) + pick(digit, 1, 3),
        lambda: f"{draw.choice(_KEYWORDS)} {pick(low, 2, 9)} {pick(low, 2, 9)}",
        lambda: f"{draw.choice(_KEYWORDS)} {draw.choice(['is', 'was', 'of'])} {pick(low, 2, 9)}",
        lambda: f"{pick(low, 3, 9)}: {pick(low, 3, 12)}",
        lambda: f"{draw.randint(1, 2100)} {draw.randint(1, 2100)}",
        lambda: pick(low, 16, 30),
    ]
    out = []
    for _ in range(n):
        text, spans = " ".join(word() for _ in range(draw.randint(0, 2))), []
        for _ in range(draw.randint(1, 2)):
            text += " " * bool(text)
            if draw.random() < 0.6:
                kind = draw.choice(KINDS)
                before, value, after = personal[kind]()
                spans.append((kind, len(text + before), len(text + before + value)))
                text += before + value + after
            else:
                text += draw.choice(harmless)()
            text += "".join(" " + word() for _ in range(draw.randint(0, 2)))
        out.append((text, spans))
    return out


# --- the model ---------------------------------------------------------------------------


@functools.lru_cache(maxsize=100_000)
def word_shape(word: str) -> int:
    """What a word looks like, as a bit per feature; 0 for ordinary words."""
    if _ORDINARY.fullmatch(word) and word.rstrip(".,;!?").lower() not in _KEYWORDS:
        return 0
    core = word.strip("\"'.,;:!?()[]{}")
    value = core.rpartition("=")[2].strip("\"'")
    digits = sum(c in "0123456789" for c in value)
    letters = sum(c.isalpha() for c in value)
    flags = (
        digits > 0,
        digits > 0 and letters == 0,
        digits > 0 and letters > 0,
        digits == len(value) and digits in (3, 4),
        digits == len(value) and digits >= 16,
        "@" in core,
        "=" in core and bool(value),
        word.strip("\"'") in ("=", ":"),
        word.startswith("+") and digits > 0,
        word.startswith("(") and digits == 3,
        value.count(".") == 3 and letters == 0 and digits > 3,
        digits == 7 and value[3:4] == "-",
        digits > 0 and 10 <= len(value) < 20,
        digits > 0 and letters > 0 and len(value) >= 16,
        len(value) == 20 and value.isupper() and value.isalnum(),
        digits > 0 and len(value) >= 10 and not set(value) - set("0123456789abcdef"),
        "/" in value or ":" in value,
        core.lower() in _KEYWORDS,
        "-" in value and digits > 0,
        len(value) >= 12 and value.isupper() and digits == 0,
        core.lower() in _KEYWORDS and word[-1:] in (":", "="),
        digits > 0 and bool(_STREWN.search(value)),
        digits == len(value) and 3 <= digits <= 4 and value[0] == "0",
        bool(_GROUPED.fullmatch(value)),
        letters == len(value) and letters >= 16,
    )
    return sum(1 << i for i, f in enumerate(flags) if f)


_STREWN = re.compile(r"[A-Za-z][0-9]+[A-Za-z]+[0-9]|[A-Za-z][0-9]+[A-Za-z]{2}")
_GROUPED = re.compile(r"[0-9]{3}-[0-9]{3}-[0-9]{4}")
_KEYWORD_BIT, _WORDS_AFTER, _OWN_BITS = 17, 4, 25
SHAPES = _OWN_BITS + 1  # and one for words shortly after a keyword


def _in_context(shapes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Word shapes with a bit more for words that follow a keyword of the same text within a few words."""
    out, keyword = shapes.copy(), np.flatnonzero(shapes >> _KEYWORD_BIT & 1)
    end = starts[np.searchsorted(starts, keyword, "right")] if len(keyword) else keyword
    for k in range(1, _WORDS_AFTER + 1):
        out[(keyword + k)[keyword + k < end]] |= 1 << _OWN_BITS
    return out


def _inputs(shapes: np.ndarray) -> np.ndarray:
    """Feature rows of words: a constant and the shape bits."""
    bits = shapes[..., None] >> np.arange(SHAPES) & 1
    return np.concatenate([np.ones((*shapes.shape, 1)), bits], axis=-1)


class Field(NamedTuple):
    """Weights of a word's own shape, of its neighbours' shapes, and of label pairs."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    moves: np.ndarray


def _forbidden() -> np.ndarray:
    """A penalty for labels that continue nothing."""
    allowed = lambda a, b: b[0] != "I" or a[1:] == b[1:]
    return np.array([[0.0 if allowed(a, b) else -1e4 for b in LABELS] for a in LABELS])


def _labels_of(text: str, spans: Iterable[Span]) -> tuple[list[int], list[int]]:
    shapes, labels = [], []
    for m in _WORD.finditer(text):
        shapes.append(word_shape(m[0]))
        label = "O"
        for kind, a, b in spans:
            if m.start() < b and m.end() > a:
                label = ("B-" if a >= m.start() else "I-") + kind
        labels.append(LABELS.index(label))
    return _in_context(np.array(shapes, np.int64), np.array([0, len(shapes)])).tolist(), labels


def train_field(sentences: Iterable[tuple[str, list[Span]]], steps: int = 120, ridge: float = 1e-3) -> Field:
    """Fit the field by gradient ascent on the mean log-likelihood of (text, spans) examples.

    All sentences are padded to one length and go through the forward and backward
    recursions together.
    """
    rows = [r for r in (_labels_of(text, spans) for text, spans in sentences) if r[0]]
    k, most = len(LABELS), max((len(s) for s, _ in rows), default=1)
    shapes, gold, real = (np.zeros((len(rows), most), t) for t in (np.int64, np.int64, bool))
    for i, (s, labels) in enumerate(rows):
        shapes[i, : len(s)], gold[i, : len(s)], real[i, : len(s)] = s, labels, True
    own = _inputs(shapes) * real[..., None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[:, 1:], after[:, :-1] = own[:, :-1], own[:, 1:]
    x = np.concatenate([own, before, after], axis=2)
    hit = np.eye(k)[gold] * real[..., None]
    pairs_seen = np.einsum("nti,ntj->ij", hit[:, :-1], hit[:, 1:])
    w, moves, barred = np.zeros((x.shape[2], k)), np.zeros((k, k)), _forbidden()
    mean, square = [np.zeros_like(w), np.zeros_like(moves)], [np.zeros_like(w), np.zeros_like(moves)]
    logsum = lambda v, axis: (top := v.max(axis=axis, keepdims=True)).squeeze(axis) + np.log(np.exp(v - top).sum(axis=axis))
    for step in range(1, steps + 1):
        score, move = x @ w, moves + barred
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0] + barred[0]
        for t in range(1, most):
            reached = logsum(ahead[:, t - 1, :, None] + move[None], 1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], reached, ahead[:, t - 1])
        total = logsum(ahead[:, -1], 1)
        for t in range(most - 2, -1, -1):
            reached = logsum(move[None] + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(real[:, t + 1, None], reached, 0)
        chance = np.exp(ahead + back - total[:, None, None]) * real[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + move + (score + back)[:, 1:, None, :] - total[:, None, None, None])
        pairs = (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))
        n = max(len(rows), 1)
        slopes = [np.einsum("ntf,ntk->fk", x, hit - chance) / n - ridge * w, (pairs_seen - pairs) / n - ridge * moves]
        for i, (value, slope) in enumerate(zip((w, moves), slopes, strict=True)):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.99 * square[i] + 0.01 * slope**2
            value += 0.2 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.99**step)) + 1e-8)
    return Field(*np.split(w, 3), moves + barred)


@functools.cache
def standard_field() -> Field:
    """The field trained on :func:`labelled_sentences`, once per process."""
    return train_field(labelled_sentences())


def decode(field: Field, shapes: np.ndarray, starts: np.ndarray, low: np.ndarray | None = None, high: np.ndarray | None = None) -> np.ndarray:
    """The likeliest label of each word of some texts, given end to end; all texts are decoded together.

    Text i has the words ``starts[i]`` to ``starts[i + 1]``. With ``low`` and ``high`` only
    these stretches are decoded; the words that enclose them have no label.
    """
    low, high = (starts[:-1], starts[1:]) if low is None or high is None else (low, high)
    order = np.argsort(low - high, kind="stable")
    low, high = low[order], high[order]
    sizes = high - low
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(low - first, sizes)
    distinct, code = np.unique(shapes, return_inverse=True)
    inputs, edge = _inputs(distinct), np.zeros(len(shapes) + 1, bool)
    edge[starts] = True
    score = (inputs @ field.own)[code[at]]
    after, before = ~edge[at], ~edge[at + 1]
    score[after] += (inputs @ field.before)[code[at[after] - 1]]
    score[before] += (inputs @ field.after)[code[at[before] + 1]]
    came, best = np.zeros((len(at), len(LABELS)), np.int8), np.zeros((len(sizes), len(LABELS)))
    longest = int(sizes.max(initial=0))
    for t in range(longest):
        n = int(np.searchsorted(-sizes, -t))  # stretches of more than t words come first
        if t == 0:
            best[:n] = score[first[:n]] + field.moves[0]
        else:
            reached = best[:n, :, None] + field.moves[None]
            came[first[:n] + t] = reached.argmax(axis=1)
            best[:n] = reached.max(axis=1) + score[first[:n] + t]
    best[~edge[high]] += field.moves[:, 0]
    found, now = np.zeros(len(at), np.int64), best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = int(np.searchsorted(-sizes, -t))
        found[first[:n] + t] = now[:n]
        if t:
            now[:n] = came[first[:n] + t, now[:n]]
    labels = np.zeros(len(shapes), np.int64)
    labels[at] = found
    return labels


def quiet_reach(field: Field, most: int = 24) -> int | None:
    """How many ordinary words on either side prove that an ordinary word has no label.

    The proof tries every pair of labels before and after such a run: its best labels must
    leave the middle free each time. None if the weights allow no such proof.
    """
    plain = field.own[0] + field.before[0] + field.after[0]
    step = field.moves + plain
    then = lambda a, b: (a[:, :, None] + b[None]).max(axis=1)
    left, right = step, field.moves
    for reach in range(1, most + 1):
        total = left[:, :, None] + right[None]  # label before the run, of its middle, after the run
        best = total.max(axis=1)
        if (total[:, 0] >= best)[best > -5e3].all():
            return reach
        left, right = then(left, step), then(step, right)
    return None


def label_words(field: Field, shapes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What :func:`decode` gives for whole texts, without the work on words that are proven to have no label."""
    reach = quiet_reach(field)
    if reach is None or not len(shapes):
        return decode(field, shapes, starts)
    place, sizes = np.arange(len(shapes)), np.diff(starts)
    from_start, to_end = place - np.repeat(starts[:-1], sizes), np.repeat(starts[1:], sizes) - 1 - place
    telling = np.concatenate([[0], np.cumsum(shapes != 0)])
    around = telling[np.minimum(place + reach + 1, len(shapes))] - telling[np.maximum(place - reach, 0)]
    unsure = (around > 0) | (from_start < reach) | (to_end < reach)
    opens = np.flatnonzero(unsure & ((from_start == 0) | ~np.concatenate([[False], unsure[:-1]])))
    closes = np.flatnonzero(unsure & ((to_end == 0) | ~np.concatenate([unsure[1:], [False]]))) + 1
    return decode(field, shapes, starts, opens, closes)


# --- whole texts ---------------------------------------------------------------------------


def _trimmed(text: str, kind: str, start: int, end: int) -> Span:
    """A span without the name before its value and without enclosing punctuation."""
    value = text[start:end]
    if kind == "secret" and "=" in value:
        start += value.rindex("=", 0, -1) + 1 if "=" in value[:-1] else 0
    while start < end and text[start] in "\"'<[{,;:":
        start += 1
    while end > start and text[end - 1] in "\"'>]}.,;:!?":
        end -= 1
    return kind, start, end


def find_spans(texts: list[str], field: Field) -> list[tuple[list[Span], list[Span]]]:
    """(pattern spans, added spans) of each text; added spans touch none of the first and are
    no part of a match of their kind that failed its pattern's check."""
    found = [pattern_spans(t) if _IN_PATTERNS.search(t) else ([], []) for t in texts]
    words = split_words(pa.array(texts, pa.string()))
    known = np.fromiter(map(word_shape, words.vocabulary.to_pylist()), np.int64, len(words.vocabulary))
    labels = label_words(field, _in_context(known[words.codes], words.starts), words.starts)
    marked = np.flatnonzero(labels)
    text_of = np.searchsorted(words.starts, marked, "right") - 1
    added: list[list[Span]] = [[] for _ in texts]
    for i in np.unique(text_of).tolist():
        here = [m.span() for m in _WORD.finditer(texts[i])]
        for p in marked[text_of == i].tolist():
            label, (start, end) = LABELS[labels[p]], here[p - words.starts[i]]
            if label[0] == "B" or not added[i]:
                added[i].append([label[2:], start, end])
            else:
                added[i][-1][2] = end
    out = []
    for text, (base, failed), extra in zip(texts, found, added, strict=True):
        spans = [s for s in (_trimmed(text, *s) for s in extra) if s[1] < s[2]]
        spans = [s for s in spans if not any(s[1] < b and a < s[2] for _, a, b in base)]
        out.append((base, [s for s in spans if not any(k == s[0] and a <= s[1] and s[2] <= b for k, a, b in failed)]))
    return out


def _by_kind(spans: Iterable[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def personal_data(
    spark: SparkSession, documents: DataFrame, sentences: list[tuple[str, list[Span]]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: pattern counts by kind, and all spans as ``kind:start:end`` text.

    Starts and ends count code points, ends exclusive. ``base_sha256`` is the digest of
    the pattern spans alone, written the same way; ``spans`` adds those of the random
    field trained on ``sentences``. Null and empty texts have none; ids are kept as they are.
    """
    shared = spark.sparkContext.broadcast(standard_field() if sentences is None else train_field(sentences))
    counted = KINDS[:4]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, "text"):
            spans = find_spans([t or "" for t in batch.column("text").to_pylist()], shared.value)
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in spans], pa.int64()) for k in counted]
            digests = pa.array([hashlib.sha256(_by_kind(base).encode()).hexdigest() for base, _ in spans], pa.string())
            listed = pa.array([_by_kind(base + added) for base, added in spans], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *counts, digests, listed], ["id", *[f"n_{k}" for k in counted], "base_sha256", "spans"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, " + "".join(f"n_{k} long, " for k in counted) + "base_sha256 string, spans string"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def mask_text(text: str, spans: Iterable[Span]) -> str:
    """Replace spans by their kind in brackets; of overlapping ones the first and longest counts."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def masked_documents(spark: SparkSession, documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked in their texts; null texts stay null."""
    shared = spark.sparkContext.broadcast(standard_field())
    place = documents.columns.index(text_col)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in balanced(batches, text_col):
            texts = batch.column(text_col).to_pylist()
            spans = find_spans([t or "" for t in texts], shared.value)
            clean = [t and mask_text(t, base + added) for t, (base, added) in zip(texts, spans, strict=True)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return documents.mapInArrow(mask, documents.schema)
