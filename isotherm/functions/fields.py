"""Strict field validation and parsing. Each function takes a column name.

Spark's built-in casts trim spaces and accept ``2013-7-1``, ``1e3`` or ``NaN``. In station files these are data
errors, so a field must match its format exactly. Invalid values become null and never raise, regardless of ANSI mode.

Every job validates the date and time of every reading, and a regular expression would cost more than the scan.
Both fields are fixed-width, so they are validated with positional byte comparisons instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric formats used in station files. Eighteen digits always fit in a bigint.
STATION_FORMAT = "[0-9]{1,18}"
INTEGER_FORMAT = "-?[0-9]{1,18}"
DECIMAL_FORMAT = r"-?[0-9]+(?:\.[0-9]+)?"
DATE_FORMAT = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_blank(text: str) -> Column:
    """Check whether the string is empty or contains only spaces."""
    return F.ltrim(text) == ""


def is_station_id(text: str) -> Column:
    return _matches(text, STATION_FORMAT)


def is_integer(text: str) -> Column:
    return _matches(text, INTEGER_FORMAT)


def is_decimal(text: str) -> Column:
    return _matches(text, DECIMAL_FORMAT)


def is_date(text: str) -> Column:
    """Check for a valid ``yyyy-MM-dd`` calendar date in the years 1 to 9999. Never returns null."""
    return to_date(text).isNotNull()


def is_date_candidate(
    text: str, min_date: date = date.min, max_date: date = date.max
) -> Column:
    """Check that a string, if castable to a date, is exactly ``yyyy-MM-dd`` and from ``min_date`` to ``max_date``.

    The bounds reject a leading sign or space and are pushed down to the scan. The other checks reject unpadded
    components and suffixes.
    """
    bounds = (
        f"`{text}` >= '{min_date.isoformat()}' AND `{text}` <= '{max_date.isoformat()}'"
    )
    dashes = " AND ".join(
        f"{_byte_slice_sql(text, start)} = binary('-')" for start in (5, 8)
    )
    return F.expr(
        f"{bounds} AND octet_length(`{text}`) = 10 AND {dashes} AND {_slice_between_sql(text, 10, '0', '9')}"
    )


def matches_date_format(text: str) -> Column:
    """Check for the ``yyyy-MM-dd`` digit pattern, without requiring a valid calendar date."""
    return is_date(text) | _matches(text, DATE_FORMAT)


def is_time(text: str) -> Column:
    """Check for an exact ``HH:mm:ss`` time from 00:00:00 to 23:59:59."""
    ranges = {
        2: ("0", "9"),
        3: (":0", ":5"),
        5: ("0", "9"),
        6: (":0", ":5"),
        8: ("0", "9"),
    }
    checks = " AND ".join(
        _slice_between_sql(text, start, *bounds) for start, bounds in ranges.items()
    )
    return F.expr(
        f"`{text}` >= '00' AND `{text}` < '24' AND octet_length(`{text}`) = 8 AND {checks}"
    )


def is_finite(number: str) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity.

    Uses plain comparisons to allow predicate pushdown.
    """
    return F.expr(f"`{number}` > double('-inf') AND `{number}` < double('inf')")


def to_station(text: str) -> Column:
    return F.when(is_station_id(text), F.col(text).try_cast("bigint"))


def to_integer(text: str) -> Column:
    return F.when(is_integer(text), F.col(text).try_cast("bigint"))


def to_decimal(text: str) -> Column:
    return F.when(is_decimal(text), F.col(text).try_cast("double"))


def to_date(text: str) -> Column:
    return F.when(is_date_candidate(text), F.col(text).try_cast("date"))


def to_date_label(text: str) -> Column:
    """Return the string unchanged if it matches the date format, otherwise null."""
    return F.when(matches_date_format(text), F.col(text))


def extract_date_parts(text: str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``year_month`` from a string validated by :func:`matches_date_format`."""
    parts = {
        "year": _int_slice_sql(text, 1, 4),
        "month": _int_slice_sql(text, 6, 2),
        "year_month": f"left(`{text}`, 7)",
    }
    return {name: F.expr(part) for name, part in parts.items()}


def to_second_of_day(text: str) -> Column:
    """Convert an ``HH:mm:ss`` time to seconds since midnight."""
    return F.when(is_time(text), valid_time_to_seconds(text))


def valid_time_to_seconds(text: str) -> Column:
    """Like :func:`to_second_of_day`, but for strings already validated by :func:`is_time`."""
    hours, minutes, seconds = (_int_slice_sql(text, start, 2) for start in (1, 4, 7))
    return F.expr(f"{hours} * 3600 + {minutes} * 60 + {seconds}")


def to_text(text: str) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return F.when(F.col(text) != "", F.col(text))


def finite_or_null(number: str) -> Column:
    return F.when(is_finite(number), F.col(number))


def _matches(text: str, pattern: str) -> Column:
    return F.col(text).rlike(rf"\A{pattern}\z")


def _byte_slice_sql(text: str, start: int, length: int = 1) -> str:
    return f"substring(binary(`{text}`), {start}, {length})"


def _int_slice_sql(text: str, start: int, length: int) -> str:
    return f"try_cast(string({_byte_slice_sql(text, start, length)}) AS int)"


def _slice_between_sql(text: str, start: int, low: str, high: str) -> str:
    slice_sql = _byte_slice_sql(text, start, len(low))
    return f"{slice_sql} >= binary('{low}') AND {slice_sql} <= binary('{high}')"
