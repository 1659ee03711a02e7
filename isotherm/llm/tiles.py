"""Distributed stages of an exact similarity self-join: deduplicate, compare size-bounded tiles, and build clusters.

Tasks never emit the full list of matching pairs (links). Each returns at most one row per item, with its link count
and one connected item, so a large near-duplicate cluster adds comparisons without causing a row explosion.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.columns import integer_divide
from isotherm.operators.components import connected_components
from isotherm.operators.joins import lookup_join
from isotherm.operators.partitioning import repartition_across_cores
from isotherm.workspace import checkpoint_and_reset_stats

# Takes two tiles and returns a boolean matrix of which rows in the first match which rows in the second.
TileComparator = Callable[[pa.Table, pa.Table], np.ndarray]

_LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"


class DedupItems:
    """Deduplicates rows that have a ``key`` and a content ``digest``. A null digest marks a row that cannot match.

    ``rows`` holds the checkpointed input with a unique ``node`` ID per row. ``originals`` holds one representative
    ``node`` per digest and its number of ``copies``; only the representatives need to be compared.
    """

    def __init__(self, rows: DataFrame):
        self.rows = checkpoint_and_reset_stats(
            rows.withColumn("node", F.monotonically_increasing_id())
        )
        by_digest = self.rows.filter("digest IS NOT NULL").groupBy("digest")
        self.originals = checkpoint_and_reset_stats(
            by_digest.agg(
                F.min("node").alias("node"),
                F.count("*").alias("copies"),
                F.min("key").alias("least_key"),
            )
        )

    def classes(self, links: DataFrame) -> DataFrame:
        """Return all rows with ``n_links`` and ``component_id``, the minimum key reachable via links or duplicates."""
        degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        joined = self.originals.join(degrees, "node", "left").join(
            _find_components(links), "node", "left"
        )
        labelled = checkpoint_and_reset_stats(
            joined.selectExpr(
                "digest",
                "least_key",
                "coalesce(label, node) AS label",
                "coalesce(n_links, 0) + copies - 1 AS n_links",
            )
        )
        # Both sides of these joins are checkpointed, so AQE can split partitions skewed by a very large cluster.
        component_ids = checkpoint_and_reset_stats(
            labelled.groupBy("label").agg(F.min("least_key").alias("component_id"))
        )
        by_digest = labelled.join(component_ids, "label").select(
            "digest", "n_links", "component_id"
        )
        singletons = self.rows.filter("digest IS NULL").selectExpr(
            "*", "0L AS n_links", "key AS component_id"
        )
        return self.rows.join(by_digest, "digest").unionByName(singletons)


@dataclass(frozen=True)
class TiledSimilarityJoin:
    """Similarity self-join of items that share the blocking key ``block`` and differ in ``band`` by at most 1.

    Items also need ``node``, ``copies``, ``weight`` and any columns that ``compare`` reads. Each task processes two
    tiles of about ``tile_weight``, regardless of block size, and returns ``node``, ``root`` and ``n_links`` per item.
    """

    block: Sequence[str]
    tile_weight: int
    compare: TileComparator

    def all_links(self, items: DataFrame) -> DataFrame:
        """Compare every candidate pair, each in exactly one task."""
        return self._compare_tiles(items.withColumn("settled", F.lit(False)))

    def spanning_links(self, items: DataFrame) -> DataFrame:
        """Find enough links to produce the same components as :meth:`all_links`, without exact link counts.

        The first pass compares each tile only with itself and the next, which connects a large near-duplicate cluster
        in linear time. Each block's largest component is then marked ``settled``, and only items outside it still need
        to be compared with all others.
        """
        local_links = self._compare_tiles(
            items.withColumn("settled", F.lit(False)), reach=1
        )
        block_weights = items.groupBy(*self.block).agg(F.sum("weight").alias("weight"))
        large_blocks = checkpoint_and_reset_stats(
            block_weights.filter(F.col("weight") > 2 * self.tile_weight).drop("weight")
        )
        if large_blocks.isEmpty():
            return local_links
        pending_items = lookup_join(items, large_blocks, self.block, "left_semi")
        labels = _find_components(local_links.join(pending_items, "node", "left_semi"))
        labelled = pending_items.join(
            checkpoint_and_reset_stats(labels), "node", "left"
        )
        component_sizes = labelled.groupBy(*self.block, "label").agg(
            F.count("label").alias("size")
        )
        largest_components = checkpoint_and_reset_stats(
            component_sizes.groupBy(*self.block).agg(
                F.max_by("label", "size").alias("largest")
            )
        )
        in_largest_component = F.coalesce(
            F.col("label") == F.col("largest"), F.lit(False)
        )
        flagged = lookup_join(labelled, largest_components, self.block).withColumn(
            "settled", in_largest_component
        )
        return local_links.union(self._compare_tiles(flagged))

    def _compare_tiles(self, items: DataFrame, reach: int | None = None) -> DataFrame:
        """Compare tiles pairwise, skipping pairs of ``settled`` items and tiles more than ``reach`` apart."""

        def candidate_tiles(status: str) -> Column:
            min_tile = F.col(f"first_{status}_tile")
            max_tile = F.col(f"last_{status}_tile")
            has_candidates = min_tile.isNotNull()
            if reach is not None:
                min_tile = F.greatest(min_tile, F.col("tile") - reach)
                max_tile = F.least(max_tile, F.col("tile") + reach)
            return F.when(has_candidates, F.sequence(min_tile, max_tile)).otherwise(
                F.array()
            )

        capped_items = items.withColumn(
            "weight", F.least("weight", F.lit(self.tile_weight))
        )
        position = F.col("band_start") + F.pmod(
            F.xxhash64("node"), F.col("band_weight")
        )
        settled_tiles = F.when(F.col("settled"), F.array()).otherwise(
            candidate_tiles("settled")
        )
        paired = (
            lookup_join(
                capped_items,
                checkpoint_and_reset_stats(self._layout(capped_items)),
                [*self.block, "settled", "band"],
            )
            .withColumn("tile", integer_divide(position, self.tile_weight))
            .withColumn(
                "other",
                F.explode(F.array_union(candidate_tiles("open"), settled_tiles)),
            )
            .selectExpr(
                *items.columns,
                "tile",
                "least(tile, other) AS first",
                "greatest(tile, other) AS second",
            )
        )
        group_cols = [*self.block, "first", "second"]
        compare = self.compare
        tile_pairs = repartition_across_cores(paired, *group_cols).groupBy(*group_cols)
        return checkpoint_and_reset_stats(
            tile_pairs.applyInArrow(
                lambda rows: _link_tiles(rows, compare), _LINKS_SCHEMA
            )
        )

    def _layout(self, items: DataFrame) -> DataFrame:
        """Compute each band's cumulative weight offset in its block (``settled`` last) and candidate tile ranges."""
        cumulative_window = Window.partitionBy(*self.block).orderBy("settled", "band")
        adjacent_window = (
            Window.partitionBy(*self.block).orderBy("band").rangeBetween(-1, 1)
        )
        start = F.col("band_start")
        weight = F.col("band_weight")
        tile_bounds = {
            f"{bound}_{status}_tile": integer_divide(
                agg_fn(F.when(condition, position)).over(adjacent_window),
                self.tile_weight,
            )
            for status, condition in (
                ("open", ~F.col("settled")),
                ("settled", F.col("settled")),
            )
            for bound, agg_fn, position in (
                ("first", F.min, start),
                ("last", F.max, start + weight - 1),
            )
        }
        bands = items.groupBy(*self.block, "settled", "band").agg(
            F.sum("weight").alias("band_weight")
        )
        return bands.withColumn(
            "band_start", F.sum(weight).over(cumulative_window) - weight
        ).withColumns(tile_bounds)


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter("node <> root").selectExpr("node AS a", "root AS b")
    )


def _link_tiles(tile_pair: pa.Table, compare: TileComparator) -> pa.Table:
    left, right = (
        np.flatnonzero(pc.equal(tile_pair["tile"], tile_pair[side]))
        for side in ("first", "second")
    )
    adjacency = np.zeros((len(tile_pair), len(tile_pair)), bool)
    if len(left) and len(right):
        adjacency[np.ix_(left, right)] = compare(
            tile_pair.take(left), tile_pair.take(right)
        )
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    n_links = np.array([copies[adjacency[row]].sum() for row in matched_rows], np.int64)
    roots = _find_component_roots(
        adjacency, matched_rows[np.argsort(nodes[matched_rows])]
    )
    return pa.table(
        {
            "node": nodes[matched_rows],
            "root": nodes[roots[matched_rows]],
            "n_links": n_links,
        }
    )


def _find_component_roots(adjacency: np.ndarray, start_rows: np.ndarray) -> np.ndarray:
    """Map each row to the first of ``start_rows`` in its connected component, using breadth-first search."""
    roots = np.full(len(adjacency), -1)
    for start in start_rows:
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
