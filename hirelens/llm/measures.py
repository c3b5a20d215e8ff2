"""Counts over whole texts as Spark SQL expressions: words, symbols, repeats, case.

Words are runs of characters other than the six ASCII white-space characters. All
expressions treat a null text as empty, and none needs Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_in_repeats(words: Column, width: int = 3) -> Column:
    """How many words lie in a run of ``width`` words that occurs at least twice in the array.

    Each run becomes one number, its hash in the high bits and its position in the low
    ones, so sorting the numbers brings equal runs together: n log n for any text.
    """

    def count(n: Column) -> Column:
        bits = F.length(F.bin(n))

        def covered(mask: Column) -> Column:
            runs = F.transform(
                F.sequence(F.lit(0), n - width),
                lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]).bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long")),
            )

            def positions(ordered: Column) -> Column:
                same = lambda x, i: F.coalesce(x.bitwiseXOR(F.get(ordered, i)).between(0, mask), F.lit(False))
                repeated = F.filter(ordered, lambda x, i: same(x, i + 1) | same(x, i - 1))
                return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))

            def total(at: Column) -> Column:
                full = F.lit(width).cast("long")
                steps = F.transform(at, lambda p, i: F.least(full, F.coalesce(F.get(at, i + 1) - p, full)))
                return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

            return let(let(F.sort_array(runs), positions), total)

        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.when(n >= width, let(mask, covered)).otherwise(F.lit(0).cast("long"))

    return let(F.size(words), count)


def text_measures(text: Column) -> Column:
    """A struct of whole-text counts (all long).

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_lines``, lines holding a word; ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, words in three-word runs found twice or more;
    ``n_upper``, capital letters; ``n_digits``; ``n_marks``, exclamation and question marks.
    """

    def of_words(text: Column) -> Column:
        def counts(words: Column, lines: Column) -> Column:
            long = lambda c: c.cast("long")
            return F.struct(
                long(F.size(words)).alias("n_words"),
                long(F.length(F.array_join(words, ""))).alias("word_chars"),
                long(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"),
                long(F.size(lines)).alias("n_lines"),
                long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
                words_in_repeats(words).alias("n_repeat_words"),
                long(F.regexp_count(text, F.lit(r"\p{Lu}"))).alias("n_upper"),
                long(F.regexp_count(text, F.lit("[0-9]"))).alias("n_digits"),
                long(F.regexp_count(text, F.lit("[!?]"))).alias("n_marks"),
            )

        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: let(lines, lambda ls: counts(words, ls)))

    return let(F.coalesce(text, F.lit("")), of_words)
