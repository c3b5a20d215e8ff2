"""Order-insensitive comparison of result rows, used to check jobs against reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise_rows(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, sql_rows, digits: int = 6, show: int = 5, rel: float = 1e-9) -> str | None:
    """None when both row multisets agree, else a short description.

    Rows are ordered by their values with floats rounded to ``digits`` places, then
    compared pairwise with floats equal up to a relative tolerance, so that sums
    taken in a different order still agree.
    """
    a = normalise_rows(spark_rows, digits)
    b = normalise_rows(sql_rows, digits)
    raw_a = sorted((tuple(_norm(v, 15) for v in r) for r in spark_rows), key=lambda r: tuple((x is None, str(x)) for x in normalise_rows([r], digits)[0]))
    raw_b = sorted((tuple(_norm(v, 15) for v in r) for r in sql_rows), key=lambda r: tuple((x is None, str(x)) for x in normalise_rows([r], digits)[0]))
    if len(raw_a) == len(raw_b) and all(_close(x, y, rel) for x, y in zip(raw_a, raw_b)):
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:show]
    only_b = [r for r in b if r not in sa][:show]
    return f"rows {len(a)} vs {len(b)}; only in job: {only_a}; only in SQL: {only_b}"
