"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.workspace import checkpoint_and_reset_stats, checkpoint

_PASSES_BY_VALUE = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its component ``label``, given undirected edges ``a``-``b``.

    Each pass merges every node into its lowest-ranked neighbour and keeps only the edges between distinct merged
    nodes. The first passes rank nodes by value, which immediately contracts dense subgraphs and stars centred on
    their smallest node. Later passes rank by a hash reseeded each time, so the graph shrinks by a constant factor
    regardless of topology: a path of a million edges takes about 15 progressively smaller passes.
    """
    mappings = []
    edges = checkpoint(edges.select("a", "b"))
    while not edges.isEmpty():
        mapping = _merge_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a <> b"
        )
        edges = checkpoint_and_reset_stats(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    while mappings:
        labels = _relabel(mappings.pop(), "label", labels)
    return labels


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(column: str) -> Column:
        return (
            F.col(column)
            if seed < _PASSES_BY_VALUE
            else F.xxhash64(F.lit(seed), column)
        )

    lower_ranked_node = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lower_ranked_node.alias("label")
    )
    # Checkpoint so that adaptive query execution can split the join on a heavily skewed label.
    labels = checkpoint_and_reset_stats(
        endpoints.groupBy("node").agg(F.min_by("label", rank("label")).alias("label"))
    )
    # One step of pointer jumping (taking the neighbour's own label) nearly halves the number of passes.
    return checkpoint(_relabel(labels, "label", labels))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(column, "new_label"), column, "left")
    return joined.withColumn(column, F.coalesce("new_label", column)).select(
        *df.columns
    )
