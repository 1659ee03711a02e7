"""Find, format and redact text spans using only column expressions.

A span is a struct with ``start``, ``end`` and usually ``kind``. Offsets are zero-based code points, and the end is
exclusive. The text is never rescanned from the start for each span, so long texts with many spans stay cheap.
"""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from isotherm.llm.columns import let, prefix_scan

PLACEHOLDER = "[REDACTED]"

_CONTEXT_CHARS = 32
_FIXED_WIDTH_ENCODING = "UTF-32"
_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches with ``start``, ``end``, ``value`` and ``before``/``after`` context.

    The pattern must not match the empty string.
    """

    def build_spans(values: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def add_offsets(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, operator.add),
            lambda ends: build_spans(values, gaps, ends),
        )

    def locate_matches(values: Column) -> Column:
        return let(
            F.when(F.size(values) > 0, F.split(text, pattern)),
            lambda gaps: add_offsets(values, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def summary(
    spans: Column, kinds: Sequence[str], is_base: Callable[[Column], Column]
) -> list[Column]:
    """Build report columns: ``n_<kind>`` and ``base_sha256`` for the base spans, and all ``spans`` as a string.

    Base spans come from fixed rules, so their digest is comparable across runs with different models.
    """
    base_spans = F.filter(spans, is_base)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, then the overall maximum. Spans must be sorted by start."""
    return prefix_scan(F.array_prepend(spans.end, 0), F.greatest)


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping ``spans`` in ``text`` with one placeholder. Spans must be sorted by start.

    Text without spans, including null text, is returned unchanged.
    """

    def build_redacted_text(
        encoded: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substr(
                encoded,
                start * _CODE_POINT_BYTES + 1,
                (end - start) * _CODE_POINT_BYTES,
            )
            # Prepend a byte order mark, or decoding would strip a leading U+FEFF from the slice.
            return F.decode(
                F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), _FIXED_WIDTH_ENCODING
            )

        def redact_segment(span: Column, i: Column) -> Column:
            return F.when(
                span.start >= max_ends[i],
                F.concat(slice_text(max_ends[i], span.start), F.lit(placeholder)),
            )

        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def replace_spans(sorted_spans: Column) -> Column:
        inputs = F.struct(
            F.encode(text, _FIXED_WIDTH_ENCODING).alias("encoded"),
            running_max_ends(sorted_spans).alias("reach"),
        )
        return F.when(
            F.size(sorted_spans) > 0,
            let(
                inputs, lambda x: build_redacted_text(x.encoded, sorted_spans, x.reach)
            ),
        ).otherwise(text)

    return let(spans, replace_spans)
