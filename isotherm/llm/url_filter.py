"""Allow or block URLs using explicit rules, falling back to boosted trees on lexical features if no rule matches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.boosting import (
    BoostedTrees,
    BoostingConfig,
    feature_array,
    fit_trees,
    probability,
)
from isotherm.llm.columns import let, null_to_empty, url_host, url_path
from isotherm.operators.joins import lookup_join
from isotherm.workspace import checkpoint_and_reset_stats

# Suffixes that are target-encoded by their block rate in the labelled URLs, as (source column, regex) pairs.
_SUFFIX_PATTERNS = {
    "top_level": ("host", r"(?:^|\.)([^.]*+)\z"),
    "domain": ("host", r"(?:^|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([A-Za-z0-9]{1,8})\z"),
}


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and a lookup table of total and blocked labelled URL counts per suffix."""

    trees: BoostedTrees
    suffixes: DataFrame


def label_urls_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url"
) -> DataFrame:
    """Return ``url`` and ``blocked`` for URLs that match a rule, as training data for classifying unmatched URLs."""
    verdicts_df = _parts(pages.select(F.col(url).alias("url"))).select(
        "url", _longest_matching_rule(rules).verdict.alias("verdict")
    )
    return verdicts_df.dropna().select(
        "url", (F.col("verdict") == "block").alias("blocked")
    )


def train_url_model(
    labelled_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> UrlModel:
    """Train a model on the columns ``url`` and ``blocked``, dropping duplicates and rows with nulls.

    Suffix statistics cover all labelled URLs; the trees train on at most ``config.max_examples`` of them. To avoid
    target leakage, the URLs are split into two folds and each uses the other's statistics during training.
    """
    deduplicated_df = (
        labelled_df.select("url", F.col("blocked").cast("boolean")).dropna().distinct()
    )
    examples = _parts(checkpoint_and_reset_stats(deduplicated_df)).withColumn(
        "half", F.pmod(F.hash("url"), F.lit(2))
    )
    count_exprs = [
        F.count_if((F.col("half") == fold) & condition).alias(f"{name}_{fold}")
        for name, condition in (("seen", F.lit(True)), ("blocked", F.col("blocked")))
        for fold in (0, 1)
    ]
    suffixes_df = examples.unpivot(
        ["half", "blocked"], list(_SUFFIX_PATTERNS), "kind", "suffix"
    )
    suffix_counts = checkpoint_and_reset_stats(
        suffixes_df.groupBy("kind", "suffix").agg(*count_exprs)
    )

    features_df = _with_features(
        examples,
        suffix_counts,
        lambda count_0, count_1: F.when(F.col("half") == 1, count_0).otherwise(count_1),
    )
    train_df = features_df.select(
        "features", F.col("blocked").alias("label"), F.xxhash64("url").alias("draw")
    )
    return UrlModel(fit_trees(train_df, config), suffix_counts)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``key``, ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_score`` for each input row.

    The longest matching rule applies, and block rules win ties. If none matches, ``rule`` is null and the URL is
    blocked when its score exceeds ``threshold``. A null URL, or one without ``://``, has an empty host and path and is
    classified by the model. There is no limit on URL length. Null and duplicate keys are preserved, other columns are
    ignored, and empty input produces empty output. A model trained on no examples scores 0.5.
    """
    parsed_df = _parts(
        pages.select(F.col(key).alias("key"), null_to_empty(url).alias("url"))
    )
    scored_df = _with_features(
        parsed_df, model.suffixes, lambda count_0, count_1: count_0 + count_1
    ).withColumns(
        {
            "rule": _longest_matching_rule(rules),
            "block_score": probability(model.trees.margin(F.col("features"))),
        }
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    verdict = F.coalesce("rule.verdict", model_verdict).alias("verdict")
    rule_name = F.col("rule.name").alias("rule")
    return scored_df.select(
        F.col("key").alias(key), "host", "path", rule_name, verdict, "block_score"
    )


def _parts(urls: DataFrame) -> DataFrame:
    parsed_df = urls.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed_df.withColumns(
        {
            kind: F.regexp_extract(*column_and_pattern, 1)
            for kind, column_and_pattern in _SUFFIX_PATTERNS.items()
        }
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    return F.coalesce(
        *map(match_rule, rules_by_priority),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _with_features(
    parsed_df: DataFrame,
    suffix_counts: DataFrame,
    combine_folds: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add the ``features`` column. ``combine_folds`` reduces a suffix's two per-fold counts to a single count."""
    features = _lexical_features(F.col("url"), F.col("host"), F.col("path"))
    for kind in _SUFFIX_PATTERNS:
        lookup_df = suffix_counts.filter(F.col("kind") == kind).drop("kind")
        parsed_df = lookup_join(
            parsed_df,
            lookup_df.toDF(kind, *(f"{kind}_{name}" for name in lookup_df.columns[1:])),
            [kind],
            "left",
        )
        n_seen, n_blocked = (
            F.coalesce(
                combine_folds(F.col(f"{kind}_{name}_0"), F.col(f"{kind}_{name}_1")),
                F.lit(0),
            )
            for name in ("seen", "blocked")
        )
        features.append((n_blocked + 1) / (n_seen + 2))
    return parsed_df.withColumn("features", feature_array(*features))


def _lexical_features(url: Column, host: Column, path: Column) -> list[Column]:
    query = F.regexp_extract(url, r"^[^?#]*+\?([^#]*)", 1)
    return [
        *map(F.length, (url, host, path, query)),
        F.regexp_count(host, F.lit(r"[^.]+")),
        F.regexp_count(path, F.lit(r"[^/]+")),
        F.regexp_count(query, F.lit(r"[^&;]+")),
        F.regexp_count(host, F.lit("-")),
        *map(_digit_ratio, (url, host)),
        *map(entropy, (url, host)),
    ]


def _digit_ratio(text: Column) -> Column:
    return F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1))


def entropy(text: Column) -> Column:
    """Return the Shannon entropy of the text's characters in bits, or 0 for an empty text."""

    def find_run_ends(sorted_chars: Column) -> Column:
        run_ends = F.transform(
            sorted_chars,
            lambda char, i: F.when(~char.eqNullSafe(F.get(sorted_chars, i + 1)), i + 1),
        )
        return F.array_compact(run_ends)

    def to_probabilities(run_ends: Column) -> Column:
        return F.transform(
            run_ends,
            lambda end, i: (end - F.zeroifnull(F.get(run_ends, i - 1)))
            / F.element_at(run_ends, -1),
        )

    char_probabilities = let(
        let(F.sort_array(F.split(text, "")), find_run_ends), to_probabilities
    )
    return F.aggregate(
        char_probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
    )
