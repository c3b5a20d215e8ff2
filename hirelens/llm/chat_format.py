"""Turn chat records of mixed layouts into marked training text, and read it back.

A record's layout is recognised by a fingerprint: the hash of its set of nested field
paths. Each known fingerprint selects a declarative mapping, which says where the turns,
roles and texts are, so a new layout is one more line in a table. Turns are written
between marks; control strings inside texts are escaped reversibly, so no text can end
its turn or start another, and the text of every turn can be read back exactly.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.tokens import balanced

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates and tokenizers give a meaning.
_CONTROL = re.compile(r"\\|<\|[^|<>\s\\]*\|>|</?s>|\[/?INST\]|<</?SYS>>|<(?:start|end)_of_turn>")
_TURN = re.compile(r"<\|im_start\|>((?:\\.|[^\\\n])*)\n(.*?)<\|im_end\|>\n", re.DOTALL)

Turn = tuple[str, str]


class TurnList(NamedTuple):
    """A layout whose field ``turns`` lists objects with a role and a text; roles may be renamed."""

    turns: str
    role: str
    text: str
    roles: dict[str, str] = {}

    def paths(self) -> list[str]:
        return [self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]

    def read(self, record: dict[str, Any]) -> list[Turn]:
        turns = [(t[self.role] or "", t[self.text] or "") for t in record[self.turns]]
        return [(self.roles.get(role, role), text) for role, text in turns]


class Fields(NamedTuple):
    """A layout with one field for each turn, as (field, role); null fields are no turn unless ``empty``."""

    fields: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        return [name for name, _ in self.fields]

    def read(self, record: dict[str, Any]) -> list[Turn]:
        return [(role, record[name] or "") for name, role in self.fields if record[name] or name not in self.optional]


LAYOUTS: tuple[TurnList | Fields, ...] = (
    TurnList("messages", "role", "content"),
    TurnList("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    Fields((("prompt", "user"), ("response", "assistant"))),
    Fields((("system", "system"), ("prompt", "user"), ("response", "assistant")), ("system",)),
    Fields((("instruction", "user"), ("input", "user"), ("output", "assistant")), ("input",)),
)


def field_paths(value: Any, at: str = "") -> set[str]:
    """Nested field paths of a record; the items of a list share one path."""
    if isinstance(value, dict):
        inner = [(f"{at}.{k}" if at else k, v) for k, v in value.items()]
        return {p for p, _ in inner}.union(*(field_paths(v, p) for p, v in inner))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{at}[]") for v in value))
    return set()


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


def escape(text: str) -> str:
    """Put a backslash inside every control string and before every backslash."""
    return _CONTROL.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """(text, loss spans): the marked text, and where the assistant's texts stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace('\n', '\\\n')}\n", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a marked text."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def format_records(records: DataFrame, id_col: str = "conv_id", record_col: str = "record", layouts: Sequence[TurnList | Fields] = LAYOUTS) -> DataFrame:
    """One row per JSON record: id, ``layout`` (its fingerprint), ``formatted`` and ``loss_spans``.

    Records of unknown layout, null and malformed ones have a null ``formatted``; their
    fingerprint (null unless the record parses) shows which mapping is missing. Null
    texts and roles are empty. A list without turns has only its own path and is an empty
    conversation. Other columns are dropped.
    """
    known = {fingerprint(x.paths()): x for x in layouts}
    known |= {fingerprint([x.turns]): x for x in layouts if isinstance(x, TurnList)}

    def convert(record: str | None) -> tuple[str | None, str | None, list[dict[str, int]] | None]:
        try:
            value = json.loads(record or "null")
        except ValueError:
            value = None
        if not isinstance(value, dict):
            return None, None, None
        layout = fingerprint(field_paths(value))
        if layout not in known:
            return layout, None, None
        text, spans = render(known[layout].read(value))
        return layout, text, [{"start": a, "end": b} for a, b in spans]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in balanced(batches, "record"):
            done = [convert(r) for r in batch.column("record").to_pylist()]
            columns = [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.string(), spans))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "layout", "formatted", "loss_spans"])

    given = records.select(F.col(id_col).alias("id"), F.col(record_col).cast("string").alias("record"))
    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, layout string, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
    return given.mapInArrow(rows, schema).withColumnRenamed("id", id_col)


def read_back(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of what marked texts hold, read from the texts and loss spans alone.

    ``turns_sha256`` covers role, line feed, text, line feed for each turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text inside the loss spans.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns = read_turns(text or "")
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans or [])
                out.append((len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(text or "")))
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array([o[i] for o in out], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    given = formatted.select(F.col(id_col).alias("id"), "formatted", "loss_spans")
    kind = given.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return given.mapInArrow(rows, schema).withColumnRenamed("id", id_col)
