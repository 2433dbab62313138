"""Parsing of the text cells the sources write: times, dates and numbers.

Each parser first checks the exact layout with a regular expression and only
then converts, so a lenient converter can never accept a malformed cell. A
cell that does not parse gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# Local time with a numeric UTC offset, e.g. 2025-11-05 09:12:11 -0400.
OFFSET_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
# Month/day/year with one or two digit month and day, e.g. 4/2/2026 or 04/02/2026.
MDY_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Wall-clock time without a zone, e.g. 2025-10-02 07:36:40.
NAIVE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# ISO 8601 instant with Z or a +hh:mm offset and optional fraction.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
               r"(Z|[+-][0-9]{2}:?[0-9]{2})$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text read as a plain decimal number, else NULL ('1,020', 'NaN', '' give NULL)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def parse_offset_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss ±hhmm' read as an instant; impossible dates give NULL."""
    c = _col(c)
    return F.when(c.rlike(OFFSET_TIME), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss Z")))


def local_date_of(text: Column | str, parsed: Column) -> Column:
    """The calendar date as written in an offset timestamp, NULL when it did not parse."""
    return F.when(parsed.isNotNull(), F.to_date(F.substring(_col(text), 1, 10)))


def parse_mdy_date(c: Column | str) -> Column:
    """Trimmed M/D/YYYY text read as a date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MDY_DATE), F.try_to_date(t, "M/d/yyyy"))


def parse_naive_time(c: Column | str) -> Column:
    """Trimmed 'yyyy-MM-dd HH:mm:ss' read as a wall-clock time (timestamp_ntz)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NAIVE_TIME), t.try_cast("timestamp_ntz"))


def parse_iso_instant(c: Column | str) -> Column:
    """ISO 8601 text with Z or an offset read as an instant."""
    c = _col(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz")))


def coerce_value(c: Column | str) -> tuple[Column, Column]:
    """Split a value cell into (number, text): one of them is set, NULL gives two NULLs."""
    c = _col(c)
    num = parse_number(c)
    return num, F.when(num.isNull(), c)
