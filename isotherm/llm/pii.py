"""Detect PII: high-recall regexes generate candidate spans, and boosted trees score them on format and context.

Detection is a single column expression, so it needs neither a shuffle nor Python workers.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.boosting import (
    BoostedTrees,
    BoostingConfig,
    feature_array,
    fit_trees,
    probability,
)
from isotherm.llm.calibration import fit_logistic, sigmoid
from isotherm.llm.columns import let, null_to_empty
from isotherm.llm.spans import PLACEHOLDER, find_matches, running_max_ends, redact
from isotherm.workspace import shared_table

# Context keywords that precede PII and non-PII numbers, in English, German, French and Spanish.
_PERSONAL_CUES = (
    "account address adresse born call card carte cell compte contact correo cuenta fax iban ip karte konto mail "
    "mobile móvil passport phone portable ssn tarjeta tel telefon teléfono téléphone visa"
).split()
_NON_PERSONAL_CUES = (
    "article auftrag build commande date doi factura facture invoice isbn issue item order page pedido population "
    "price rechnung release section serial sku ticket total tracking version"
).split()
# Span formats used as features: date, decimal, year range, number with thousands separators, social security number.
_FORMAT_PATTERNS = (
    r"^(?:[0-9]{4}([-/.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/.])[0-3]?[0-9]\2[0-9]{4})(?![0-9])",
    r"^[0-9]++\.[0-9]++$",
    r"^[12][0-9]{3} ?- ?[12][0-9]{3}$",
    r"^[1-9][0-9]{0,2}(?:[ .][0-9]{3})++$",
    r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$",
)
_COUNT_FEATURE_PATTERNS = ("[0-9]+", r"\x20", "-", r"\.", "[()]", "[:/]", r"\p{L}")
_CALIBRATION_SPLIT_MODULUS = 4
_MARGIN_DECIMALS = 2
_DEFAULT_THRESHOLD = 0.5


class CandidateGenerator(NamedTuple):
    """Generates the leftmost non-overlapping matches of ``pattern``. Those validated by ``proves`` skip scoring."""

    kind: str
    pattern: str
    proves: Callable[[Column], Column] = lambda value: F.lit(False)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: (acc + term) % 10) == 0


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(?:1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(value)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# Lookbehinds and possessive quantifiers do not change the matches. They keep matching linear-time and stack-safe
# on long character runs.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)
LOOSE_GENERATORS = (
    CandidateGenerator("number", r"[+(0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+"),
    CandidateGenerator("number", r"[0-9]{7,}+"),
    CandidateGenerator(
        "account", r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "ipv6", r"[0-9A-Fa-f](?<![\w:].)[0-9A-Fa-f]{0,3}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++\x20?[\[(](?:at|AT)[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[\w-]++)++",
    ),
)
GENERATORS = STRICT_GENERATORS + LOOSE_GENERATORS


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, Platt scaling coefficients for their log-odds, and a redaction threshold per PII kind."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: Mapping[str, float]

    def spans(self, text: Column | str) -> Column:
        """Return the PII spans in the full text, each with ``kind``, ``proven`` and ``probability``.

        Spans are sorted by start offset, then generator order. Rule-validated (``proven``) spans are always kept, even
        if they overlap. Others are kept if they exceed their kind's threshold and are not nested in another selected
        span; for identical ranges, the first generator takes precedence. Null or empty text yields no spans.
        """
        thresholds = F.lit(
            [
                self.thresholds.get(generator.kind, _DEFAULT_THRESHOLD)
                for generator in GENERATORS
            ]
        )

        def score_span(span: Column) -> Column:
            calibrated_prob = probability(
                self.intercept
                + self.slope * self.trees.margin(_extract_span_features(span))
            )
            return span.withField(
                "probability", F.when(span.proven, 1.0).otherwise(calibrated_prob)
            )

        def is_selected(span: Column) -> Column:
            return span.proven | (span.probability > thresholds[span.generator])

        selected = F.filter(
            F.transform(generate_candidates(text), score_span), is_selected
        )
        sorted_spans = _sort_spans(
            _drop_nested_spans(selected), lambda span: [span.start, span.generator]
        )
        fields = ("start", "end", "kind", "proven", "probability")
        return F.transform(
            sorted_spans,
            lambda span: F.struct(*(span[field].alias(field) for field in fields)),
        )


def generate_candidates(text: Column | str) -> Column:
    """Return the possibly overlapping matches of all generators, tagged with ``generator``, ``kind`` and ``proven``."""

    def find_candidates(index: int, generator: CandidateGenerator) -> Column:
        def tag_match(match: Column) -> Column:
            tagged = match.withField("generator", F.lit(index)).withField(
                "kind", F.lit(generator.kind)
            )
            return tagged.withField("proven", generator.proves(match.value))

        return F.transform(
            find_matches(null_to_empty(text), generator.pattern), tag_match
        )

    return F.concat(
        *(
            find_candidates(index, generator)
            for index, generator in enumerate(GENERATORS)
        )
    )


def detect_pii(
    docs: DataFrame,
    model: PiiModel,
    key_col: str = "doc_id",
    text_col: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Return ``key_col``, the ``spans`` from :meth:`PiiModel.spans` and the ``redacted`` text for each input row.

    Null text stays null, and null and duplicate keys are preserved. Other columns are ignored, and empty input
    produces empty output.
    """
    detected = docs.select(
        F.col(key_col).alias("key"),
        F.col(text_col).alias("text"),
        model.spans(text_col).alias("spans"),
    )
    redacted = redact(F.col("text"), F.col("spans"), placeholder)
    return detected.select(
        F.col("key").alias(key_col), "spans", redacted.alias("redacted")
    )


def train_pii_model(
    annotated_docs: DataFrame,
    config: BoostingConfig = BoostingConfig(),
    false_negative_cost: float = 4.0,
) -> PiiModel:
    """Train on the ``text`` and ``spans`` (``start``, ``end``) columns. All PII in each text must be annotated.

    A candidate is labelled positive if its intersection over union with an annotated span is at least 0.8. The trees
    are fitted on at most ``config.max_examples`` candidates from three quarters of the texts. All candidates from the
    remaining quarter are used to calibrate probabilities and tune each kind's threshold, with one false negative
    costing ``false_negative_cost`` false positives. Null ``spans`` are treated as empty. A model trained without
    examples selects only ``proven`` spans.
    """
    candidates = annotated_docs.select(
        F.xxhash64("text").alias("origin"),
        "spans",
        F.explode(generate_candidates("text")).alias("span"),
    )
    span = F.col("span")
    examples = candidates.filter(~span.proven).select(
        span.kind.alias("kind"),
        _extract_span_features(span).alias("features"),
        F.coalesce(
            F.exists("spans", lambda annotation: _spans_match(span, annotation)),
            F.lit(False),
        ).alias("label"),
        F.xxhash64("origin", span.start, span.generator).alias("draw"),
        (F.pmod("origin", F.lit(_CALIBRATION_SPLIT_MODULUS)) == 0).alias("calibrates"),
    )
    with shared_table(examples) as materialized:
        trees = fit_trees(materialized.filter(~F.col("calibrates")), config)
        margin = F.round(trees.margin(F.col("features")), _MARGIN_DECIMALS)
        histogram = sorted(
            materialized.filter("calibrates")
            .groupBy("kind", margin, "label")
            .count()
            .collect()
        )

    kinds = np.array([row.kind for row in histogram], str)
    margins, labels, counts = (
        np.array([row[1:] for row in histogram], float).reshape(-1, 3).T
    )
    (intercept, slope), _ = fit_logistic(
        np.column_stack([np.ones_like(margins), margins]), labels, counts
    )
    probabilities = sigmoid(intercept + slope * margins)
    gains = counts * np.where(labels, false_negative_cost, -1)
    thresholds = {
        str(kind): _find_best_threshold(
            probabilities[kinds == kind], gains[kinds == kind]
        )
        for kind in np.unique(kinds)
    }
    return PiiModel(trees, float(intercept), float(slope), thresholds)


def _find_best_threshold(probabilities: np.ndarray, gains: np.ndarray) -> float:
    """Grid-search for the threshold that maximizes total gain, breaking ties by distance to the default."""
    thresholds = sorted(
        (step / 20 for step in range(1, 20)),
        key=lambda threshold: abs(threshold - _DEFAULT_THRESHOLD),
    )
    return max(thresholds, key=lambda threshold: gains[probabilities > threshold].sum())


def _spans_match(left: Column, right: Column) -> Column:
    overlap = F.least(left.end, right.end) - F.greatest(left.start, right.start)
    return overlap >= 0.8 * (
        F.greatest(left.end, right.end) - F.least(left.start, right.start)
    )


def _extract_span_features(span: Column) -> Column:
    def is_preceded_by(cues: list[str]) -> Column:
        return span.before.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")

    return feature_array(
        *(span.generator == index for index in range(len(GENERATORS))),
        span.end - span.start,
        F.length(_extract_digits(span.value)),
        *(
            F.regexp_count(span.value, F.lit(pattern))
            for pattern in _COUNT_FEATURE_PATTERNS
        ),
        span.value.rlike(r"^[+(0]"),
        _passes_luhn(span.value),
        *(span.value.rlike(pattern) for pattern in _FORMAT_PATTERNS),
        is_preceded_by(_PERSONAL_CUES),
        is_preceded_by(_NON_PERSONAL_CUES),
        span.before.rlike(r"[\w.+#$€£/)-]\z|[0-9)]\x20\z"),
        span.after.rlike(r"^(?:[\w%)]|[\x20.,/-]\(?[0-9])"),
    )


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    return F.sort_array(
        F.transform(
            spans, lambda span: F.struct(F.array(*sort_keys(span)), span.alias("span"))
        )
    ).span


def _drop_nested_spans(spans: Column) -> Column:
    def drop_nested(sorted_spans: Column) -> Column:
        return let(
            running_max_ends(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda s, i: s.proven | (s.end > max_ends[i])
            ),
        )

    outermost_first = _sort_spans(
        spans, lambda s: [s.start, -s.end, (~s.proven).cast("int"), s.generator]
    )
    return let(outermost_first, drop_nested)
