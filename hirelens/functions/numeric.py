"""Rounding rules.

Half-to-even rounding to ``p`` places is computed as ``rint(x * 10**p) / 10**p`` on
doubles, the rule pandas and numpy use for ``round``; report values therefore agree
with data sets produced by those tools, ties included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c, places: int = 0) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    if places == 0:
        return F.rint(c)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
