"""Salary parsing, annualisation and conversion to US dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.numeric import round_half_even
from hirelens.functions.text import trim_ws

# Multipliers that turn a pay period into a year (period compared upper-cased).
PERIOD_MULTIPLIERS = {"YEAR": 1, "MONTH": 12, "WEEK": 52, "DAY": 260, "HOUR": 2080}

_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def parse_amount(c: Column) -> Column:
    """A salary bound published as text: the trimmed text as a decimal number, else null.

    ``85000``, ``85000.0`` and `` 85000`` parse; ``85,000``, ``n/a`` and ``''`` do not.
    """
    t = trim_ws(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def period_multiplier(period: Column) -> Column:
    pairs = []
    for name, mult in PERIOD_MULTIPLIERS.items():
        pairs += [F.lit(name), F.lit(float(mult))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.upper(period)), F.lit(1.0))


def annualize(amount: Column, period: Column) -> Column:
    """Amount per year; an unknown or missing period multiplies by 1."""
    return amount * period_multiplier(period)


def to_usd(annual: Column, units_per_usd: Column) -> Column:
    """Annual amount divided by the currency's units per dollar, to 2 places."""
    return round_half_even(F.try_divide(annual, units_per_usd), 2)


def midpoint(lo: Column, hi: Column) -> Column:
    """Mean of whichever bounds are present; not rounded."""
    return F.coalesce((lo + hi) / 2.0, lo, hi)
