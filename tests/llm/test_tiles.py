"""Scalability test for the tiled self-join on a large synthetic cluster of near-duplicates."""

import numpy as np
from pyspark.sql import functions as F

from isotherm.llm.tiles import TiledSimilarityJoin
from isotherm.operators.components import connected_components


def test_connects_large_cluster_with_linear_comparisons_and_bounded_task_size(spark):
    n_items = 6000
    tile_rows = 40
    pairs_compared = spark.sparkContext.accumulator(0)

    def match_by_colour(left, right):
        assert max(len(left), len(right)) <= 2 * tile_rows
        pairs_compared.add(len(left) * len(right))
        return np.equal.outer(left["colour"], right["colour"])

    # All items match each other, except for three separate pairs whose IDs are far apart.
    colour_expr = "if(id % 3000 < 3, id % 3000, -1) AS colour"
    constant_exprs = "0 AS block", "0L AS band", "1 AS weight", "1 AS copies"
    items = spark.range(n_items).selectExpr("id AS node", colour_expr, *constant_exprs)
    edges = TiledSimilarityJoin(["block"], tile_rows, match_by_colour).spanning_links(
        items
    )

    labels = connected_components(
        edges.filter("node <> root").selectExpr("node AS a", "root AS b")
    )
    sizes = labels.groupBy("label").agg(F.count("*").alias("size")).collect()
    assert sorted(row.size for row in sizes) == [2, 2, 2, n_items - 6]
    assert pairs_compared.value < 4 * tile_rows * n_items
