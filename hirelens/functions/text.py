"""Text column functions: whitespace, HTML and title case.

Whitespace means Unicode whitespace as a Python ``str.split()`` sees it: Java's
``(?U)\\s`` plus the information separators U+001C..U+001F, which Java misses.
"""

from __future__ import annotations

import html

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WS = r"(?U)[\s\x1c-\x1f]"
WS_RUN = r"(?U)[\s\x1c-\x1f]+"
# Letters, digits and underscore: the characters a whole-word match may not touch.
WORD_CHAR = r"[\p{L}\p{N}_]"
TAG = r"<[^>]*>"


def collapse_ws(c: Column) -> Column:
    """Collapse every run of Unicode whitespace to one space and trim the ends."""
    return F.trim(F.regexp_replace(c, WS_RUN, " "))


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping inner runs."""
    return F.regexp_replace(c, r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def clean_name(c: Column) -> Column:
    """Whitespace-collapsed name with case kept; empty becomes null."""
    return F.nullif(collapse_ws(c), F.lit(""))


@F.arrow_udf(T.StringType())
def decode_entities(s: pa.Array) -> pa.Array:
    """Decode HTML character references (named and numeric) in each value; only values with one become Python strings."""
    marked = pc.fill_null(pc.match_substring(s, "&"), False)
    decoded = pa.array([html.unescape(v) for v in s.filter(marked).to_pylist()], s.type)
    return pc.replace_with_mask(s, marked, decoded)


def strip_html(c: Column) -> Column:
    """Plain text of an HTML fragment.

    Each tag becomes one space, then character references are decoded, then
    whitespace runs collapse to one space. Null gives ''. Text inside script and
    style elements is kept, and decoded ``<`` and ``>`` stay as text.
    """
    no_tags = F.regexp_replace(F.coalesce(c, F.lit("")), TAG, " ")
    return collapse_ws(decode_entities(no_tags))


def title_case_runs(c: Column) -> Column:
    """Title-case each run of letters: first letter upper, the rest lower.

    A new run starts after every non-letter, so ``ON_SITE`` becomes ``On_Site``.
    """
    runs = F.split(c, r"(?<=\P{L})(?=\p{L})|(?<=\p{L})(?=\P{L})")
    cased = F.transform(
        runs,
        lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
    )
    return F.array_join(cased, "")
