"""Sample a corpus to target mixture weights over a hierarchy of domains, languages and sources."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.columns import integer_divide
from isotherm.operators.joins import lookup_join
from isotherm.workspace import checkpoint_and_reset_stats, shared_table

UNKNOWN = "unknown"

_SAMPLE_HASH_BITS = 62


@dataclass(frozen=True)
class MixConfig:
    """Target weights and size of a corpus mixture.

    ``weights`` maps each hierarchy column, from the top level down, to the weights of that column's values. Weights
    are relative among siblings. A path such as ``books/en`` overrides the plain value ``en``, unlisted values use
    ``default_weight``, and 0 excludes a branch. The token budget is ``total_tokens`` if set, otherwise
    ``corpus_share`` times the corpus token count. No document is used more than ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    default_weight: float = 1.0
    seed: int = 0

    def __post_init__(self):
        values = [self.default_weight, self.corpus_share, self.total_tokens or 0]
        values += [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError("weights and sizes must be finite and not negative")
        if not self.weights or self.max_epochs < 1:
            raise ValueError("a recipe needs at least one level and one epoch")


def sample_mixture(
    docs: DataFrame, config: MixConfig, key: str = "doc_id", tokens: str = "n_tokens"
) -> DataFrame:
    """Return one row per sampled document and ``epoch`` (0-based), with that epoch's sampling hash in ``draw``.

    Token budgets are allocated top-down by weight. Budget that a branch cannot fill is redistributed to its siblings,
    and to other branches only once the siblings are exhausted. A leaf's epochs are logically concatenated, each
    ordered by seeded hash, and documents that start within the leaf's budget are selected in full. Only each leaf's
    cutoff hash is computed, which avoids sorting the documents.

    A null level is treated as ``unknown``. Documents without a positive number of ``tokens`` are never selected. Rows
    of a leaf with duplicate or null keys all count and are selected together. Existing ``epoch`` and ``draw`` columns
    are overwritten, and all others are passed through. Empty input produces empty output.
    """
    path_cols = _path(config)
    levels = [
        F.coalesce(F.col(level).cast("string"), F.lit(UNKNOWN))
        for level in config.weights
    ]
    df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(key).alias("identity"),
        F.col(tokens).cast("bigint").alias("tokens"),
        *(level.alias(name) for level, name in zip(levels, path_cols)),
    )
    with shared_table(df.drop("row")) as doc_sizes:
        cutoffs = _compute_sampling_cutoffs(doc_sizes.filter("tokens > 0"), config)

    whole_epochs = F.col("whole_epochs")
    n_epochs = whole_epochs + F.when(
        _sample_hash(config, whole_epochs) <= F.col("last_draw"), 1
    ).otherwise(0)
    epochs = F.when(
        (n_epochs > 0) & (F.col("tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    sampled = lookup_join(df, cutoffs, path_cols).select(
        "row", "identity", F.explode(epochs).alias("epoch")
    )
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("draw", _sample_hash(config, F.col("epoch")))
    )
    return sampled.select(row.alias("row")).select("row.*")


def _path(config: MixConfig) -> list[str]:
    return [f"level_{depth}" for depth in range(len(config.weights))]


def _sample_hash(config: MixConfig, epoch: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), epoch, "identity"), 64 - _SAMPLE_HASH_BITS
    )


def _weight_at_depth(config: MixConfig, depth: int) -> Column:
    path_cols = _path(config)[: depth + 1]
    level_weights = list(config.weights.values())[depth]
    entries = (
        F.lit(part)
        for name, weight in level_weights.items()
        for part in (name, float(weight))
    )
    weights = F.create_map(*entries).cast("map<string, double>")
    return F.coalesce(
        weights[F.concat_ws("/", *path_cols)],
        weights[F.col(path_cols[-1])],
        F.lit(float(config.default_weight)),
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``whole_epochs`` in each leaf's budget and the cutoff hash (``last_draw``) of any partial epoch."""
    path_cols = _path(config)
    leaves = checkpoint_and_reset_stats(
        doc_sizes.groupBy(*path_cols).agg(
            F.count("*").alias("n_docs"), F.sum("tokens").alias("supply")
        )
    )
    sampling_plan = checkpoint_and_reset_stats(
        _compute_leaf_budgets(leaves, config).select(
            *path_cols,
            integer_divide(F.col("budget"), F.col("supply"))
            .cast("int")
            .alias("whole_epochs"),
            (F.col("budget") % F.col("supply")).alias("rest"),
            integer_divide(
                F.lit(2**_SAMPLE_HASH_BITS), F.ceil(F.sqrt("n_docs"))
            ).alias("stretch_width"),
        )
    )
    # Bucket a leaf's n documents into sqrt(n) hash ranges, so that neither search sorts more than about sqrt(n) rows.
    hashed = lookup_join(doc_sizes, sampling_plan, path_cols).withColumn(
        "last_draw", _sample_hash(config, F.col("whole_epochs"))
    )
    hashed = hashed.withColumn(
        "stretch", integer_divide(F.col("last_draw"), F.col("stretch_width"))
    )
    cutoff_buckets = checkpoint_and_reset_stats(
        _find_budget_cutoff(hashed, path_cols, "stretch")
    )
    cutoffs = _find_budget_cutoff(
        lookup_join(hashed.drop("rest"), cutoff_buckets, [*path_cols, "stretch"]),
        path_cols,
        "last_draw",
    )
    return checkpoint_and_reset_stats(
        sampling_plan.join(cutoffs, path_cols, "left").select(
            *path_cols, "whole_epochs", "last_draw"
        )
    )


def _find_budget_cutoff(
    df: DataFrame, path_cols: list[str], order_col: str
) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's cumulative token count reaches the budget in ``rest``.

    The returned ``rest`` is the budget remaining just before that value.
    """
    token_counts = df.groupBy(*path_cols, "rest", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy(*path_cols).orderBy(order_col)
    ) - F.col("tokens")
    remaining_budgets = token_counts.withColumn(
        "rest", F.col("rest") - preceding_tokens
    )
    return remaining_budgets.filter("0 < rest AND rest <= tokens").select(
        *path_cols, order_col, "rest"
    )


def _compute_leaf_budgets(leaves: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the token ``budget`` of each leaf, dropping branches with zero weight."""
    path_cols = _path(config)
    total_tokens = config.total_tokens
    if total_tokens is None:
        total_tokens = round(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    for depth in range(len(path_cols)):
        leaves = leaves.filter(_weight_at_depth(config, depth) > 0)

    budgets = None
    for depth in range(len(path_cols)):
        parent_cols = path_cols[:depth]
        nodes = leaves.groupBy(*path_cols[: depth + 1]).agg(
            *(F.sum(name).alias(name) for name in ("n_docs", "supply"))
        )
        if parent_cols:
            nodes = nodes.join(budgets.select(*parent_cols, "budget"), parent_cols)
        else:
            nodes = nodes.withColumn("budget", F.lit(total_tokens).cast("bigint"))
        nodes = nodes.withColumns(
            {
                "weight": _weight_at_depth(config, depth),
                "capacity": F.col("supply") * config.max_epochs,
            }
        )
        budgets = _allocate_parent_budget(nodes, parent_cols, path_cols[depth])
    return budgets


def _allocate_parent_budget(
    nodes: DataFrame, parent_cols: list[str], node_col: str
) -> DataFrame:
    """Replace the parent's ``budget`` with each node's share, proportional to ``weight`` and capped at ``capacity``.

    Uses water-filling: siblings saturate in order of capacity per unit weight. Treating all siblings before a node as
    saturated gives a rate of tokens per unit weight for the others, and the true rate is the maximum of these rates.
    Allocations are integers and sum exactly.
    """
    sibling_window = Window.partitionBy(*parent_cols)
    asc_window = sibling_window.orderBy(F.col("capacity") / F.col("weight"), node_col)
    # Reverse the sort order, because a frame from the current row to the end would be recomputed for every row.
    desc_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(node_col)
    )
    preceding_capacity = F.sum("capacity").over(asc_window) - F.col("capacity")
    with_rates = nodes.withColumn(
        "rate",
        (F.col("budget") - preceding_capacity) / F.sum("weight").over(desc_window),
    )
    allocations = with_rates.withColumn(
        "part",
        F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight")),
    )
    cumulative = allocations.withColumn(
        "so_far", F.round(F.sum("part").over(asc_window)).cast("bigint")
    )
    return cumulative.withColumn(
        "budget",
        F.least("capacity", F.col("so_far") - F.lag("so_far", 1, 0).over(asc_window)),
    )
