"""Date and timestamp parsing that keeps the written calendar day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is accepted when the text starts with yyyy-MM-dd and then ends or has a 'T'.
_ISO_DATE = r"^(\d{4}-\d{2}-\d{2})(T.*)?$"
# A timestamp must at least carry a date and an hour:minute time.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
_NO_OFFSET = r"^.{10}[T ][0-9:.,]+$"


def parse_iso_date(c: Column) -> Column:
    """The calendar date as written, with no zone shift; invalid dates give null.

    ``2026-04-30T23:30:00-05:00`` is 30 April; ``2026-02-30`` and ``2026`` are null.
    """
    ymd = F.regexp_extract(c, _ISO_DATE, 1)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(ymd, "yyyy-MM-dd"))


def parse_timestamp(c: Column) -> Column:
    """An ISO 8601 timestamp as an instant, in UTC where it names no offset; anything else is null."""
    instant = F.when(c.rlike(_NO_OFFSET), F.concat(c, F.lit("Z"))).otherwise(c)
    return F.when(c.rlike(_ISO_TS), instant.try_cast("timestamp"))


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")
