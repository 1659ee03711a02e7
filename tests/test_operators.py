"""Test the generic operators against plain Python reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from isotherm.operators import joins
from isotherm.operators.clipping import compute_sigma_clipped_means
from isotherm.operators.components import connected_components
from isotherm.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join, size_in_bytes
from isotherm.operators.quantiles import compute_weighted_quantiles
from isotherm.operators.segments import ShiftTest, segment_series
from isotherm.operators.timeline import (
    BLOCK_SECONDS,
    block_window,
    split_into_time_blocks,
)
from isotherm.sources.literal import create_small_dataframe
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings


@pytest.fixture
def skewed_facts(spark):
    """Return a fact table where a third of the rows are identical and another third have a null join key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 50 END")
    return spark.range(3000, numPartitions=30).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    rows = [(key, f"name {key}") for key in [0, 0, None, *range(1, 30)]]
    return create_small_dataframe(spark, rows, "key bigint, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed_facts, lookup, no_broadcasts, how):
    assert_same_rows(
        lookup_join(skewed_facts, lookup, ["key"], how),
        skewed_facts.join(lookup, "key", how),
    )


@pytest.mark.parametrize("busy_key", ["key = 0", "key IS NULL"])
def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, skewed_facts, lookup, no_broadcasts, busy_key
):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 16},
    ):
        joined_df = lookup_join(skewed_facts, lookup, ["key"], "left").withColumn(
            "task", F.spark_partition_id()
        )
        rows_per_partition = Counter(
            row.task for row in joined_df.filter(busy_key).collect()
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 3


@pytest.mark.parametrize(
    ("how", "words"),
    [("inner", 1000), ("left", 1), ("left_semi", 1), ("left_anti", 1000)],
)
def test_prefiltered_lookup_matches_plain_join(
    skewed_facts, lookup, no_broadcasts, monkeypatch, how, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    joined_df = lookup_join(skewed_facts, lookup, ["key"], how, sieve_by=["key"])
    assert_same_rows(joined_df, skewed_facts.join(lookup, "key", how))


def test_prefilter_preserves_matches_when_join_key_types_differ(
    skewed_facts, lookup, no_broadcasts
):
    int_key_df = skewed_facts.withColumn("key", F.col("key").cast("int"))
    assert_same_rows(
        lookup_join(int_key_df, lookup, ["key"], sieve_by=["key"]),
        int_key_df.join(lookup, "key"),
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed_facts, lookup):
    size = size_in_bytes(lookup)
    assert size > size_in_bytes(lookup.withColumn("name", F.lit("")))
    for limit, expect_shuffle in ((size, False), (size - 1, True)):
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert (
                "SortMergeJoin"
                in get_physical_plan(lookup_join(skewed_facts, lookup, ["key"]))
            ) == expect_shuffle


def test_lookup_rejects_join_types_incompatible_with_salting(skewed_facts, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed_facts, lookup, ["key"], "full")


def test_time_blocks_preserve_range_windows_across_block_boundaries(spark):
    overlap = 1000
    offsets = (-1001, -1000, -1, 0, 999, 1000, 2001)
    rng = random.Random(1)
    timestamps = sorted(
        block * BLOCK_SECONDS + offset
        for block in range(-9, 9)
        for offset in rng.sample(offsets, 3)
    )
    series_df = create_small_dataframe(
        spark, [(1, ts) for ts in timestamps], "station_id bigint, moment bigint"
    )
    window_count = F.count("*").over(block_window().rangeBetween(-overlap, overlap))
    counts_df = (
        split_into_time_blocks(series_df, overlap, overlap)
        .withColumn("n", window_count)
        .filter("owned")
        .select("moment", "n")
    )
    assert_same_rows(
        counts_df,
        [
            (ts, sum(abs(ts - other_ts) <= overlap for other_ts in timestamps))
            for ts in timestamps
        ],
    )


@pytest.mark.parametrize("buckets", [8, 4096])
def test_weighted_quantiles_are_exact(spark, buckets):
    rng = random.Random(2)
    extremes = [(-1.7e308, 0.1), (1.7e308, 0.1)]
    groups = {
        "smooth": [(rng.gauss(0, 5), rng.random()) for _ in range(300)],
        "outliers": [(1 + rng.random() * 1e-9, rng.random()) for _ in range(50)]
        + extremes,
        "ties": [(float(value), 1.0) for value in range(10)],
        "single": [(4.0, 1e-200)] * 2,
    }
    probabilities = (0.0, 0.1, 0.5, 0.9, 1.0)
    expected = []
    for name, pairs in groups.items():
        values, weights = zip(*sorted(pairs))
        cum_weights = list(accumulate(weights))
        for p in probabilities:
            expected.append(
                (
                    name,
                    p,
                    next(
                        v
                        for v, w in zip(values, cum_weights)
                        if w >= p * cum_weights[-1]
                    ),
                )
            )
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    input_df = create_small_dataframe(
        spark, rows, "name string, value double, weight double"
    )
    assert sorted(
        collect_rows(
            compute_weighted_quantiles(input_df, ["name"], probabilities, buckets)
        )
    ) == sorted(expected)


@pytest.mark.parametrize("max_packed_values", [0, 20, 10_000])
def test_sigma_clipping_matches_python_reference(spark, max_packed_values):
    rng = random.Random(3)
    groups = {
        "cascade": [rng.gauss(0, 1) for _ in range(200)] + [8.0, 300.0, -1e4, 1e9],
        "repeats": [5.0] * 40 + [5.1] * 3 + [9.0],
        "on the limit": [0.0] * 9 + [10.0],
        "single": [1.5],
    }

    def sigma_clip(values):
        mean = statistics.fmean(values)
        stddev = statistics.pstdev(values)
        inliers = [value for value in values if abs(value - mean) <= 3 * stddev + 1e-6]
        return (len(inliers), mean) if inliers == values else sigma_clip(inliers)

    rows = [(name, value) for name, values in groups.items() for value in values]
    input_df = create_small_dataframe(spark, rows, "name string, value double")
    actual_df = compute_sigma_clipped_means(
        input_df, ["name"], max_packed_values=max_packed_values
    )
    assert_same_rows(
        actual_df,
        [(name, len(values), *sigma_clip(values)) for name, values in groups.items()],
    )


def test_distributed_clipping_converges_after_many_iterations(spark):
    values = [0.0, 1.0] * 20 + [100.0**power for power in range(1, 17)]
    input_df = create_small_dataframe(
        spark, [(1, value) for value in values], "key int, value double"
    )
    assert_same_rows(
        compute_sigma_clipped_means(input_df, ["key"], max_packed_values=0),
        [(1, 56, 40, 0.5)],
    )


def test_connected_components_converge_on_long_chain(spark):
    labels_df = connected_components(
        spark.range(200_000).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_same_rows(labels_df.groupBy("label").count().select("count"), [(200_001,)])


def test_connected_components_handle_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(4).sample(range(1000, 1600), 600)
    graphs = [
        [(node, node + 1) for node in range(500)],
        list(zip(shuffled_nodes, shuffled_nodes[1:])),
        [(2000, leaf) for leaf in range(2001, 2300)],
        [(-1, -2), (-2, -3), (-3, -1), (-2, -1)],
    ]
    edges_df = create_small_dataframe(
        spark, [edge for graph in graphs for edge in graph], "a bigint, b bigint"
    )
    nodes_by_label = defaultdict(list)
    for node, label in collect_rows(connected_components(edges_df)):
        nodes_by_label[label].append(node)
    expected = [{node for edge in graph for node in edge} for graph in graphs]
    assert sorted(map(sorted, nodes_by_label.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize(("min_length", "short_cuts"), [(6, [0, 6]), (3, [0, 3, 6])])
def test_segments_start_at_change_points(spark, min_length, short_cuts):
    rng = random.Random(5)
    levels = {
        "steady": [0.0] * 60,
        "two shifts": [0.0] * 20 + [2.0] * 25 + [-1.0] * 15,
        "short": [0.0] * 3 + [9.0] * 3,
    }
    values = {
        name: [level + rng.gauss(0, 0.2) for level in levels[name]] for name in levels
    }
    rows = [(name, *entry) for name in values for entry in enumerate(values[name])]
    series_df = create_small_dataframe(
        spark, rows, "name string, position int, value double"
    )
    segments_df = segment_series(series_df, "name", ShiftTest(min_length=min_length))

    bounds = {"steady": [0, 60], "two shifts": [0, 20, 45, 60], "short": short_cuts}
    expected = [
        (name, a, statistics.fmean(values[name][a:b]))
        for name in bounds
        for a, b in pairwise(bounds[name])
    ]
    assert_same_rows(segments_df.select("name", "start", "level").distinct(), expected)
