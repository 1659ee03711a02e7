"""Shared column expressions for strings and arrays."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum. ``combine`` must be associative.

    The stride doubles in each step, so the scan is O(n log n). Appending to an array would be O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(
            F.transform(steps, lambda step: F.pow(2, step).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("bigint")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty without ``://``."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty without ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)
