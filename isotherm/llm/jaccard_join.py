"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingle frequencies over the corpus. Two similar sets must share one of their rarest shingles (prefix
   filtering), so these shingles assign each document to one candidate group that contains all its matches.
2. Partition the groups into tiles. In each tile, an R-tree over count vectors generates candidate pairs.
3. Verify the candidate pairs on their full shingle sets.

Shingles are compared by 64-bit hashes.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm.columns import null_to_empty
from isotherm.llm.count_tree import CountTree, build_count_vectors
from isotherm.llm.tiles import DedupItems, TiledSimilarityJoin
from isotherm.operators.components import connected_components
from isotherm.operators.partitioning import repartition_across_cores
from isotherm.workspace import checkpoint_and_reset_stats

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Per-row overhead in bytes and in shingles. It bounds the number of rows per task when documents are short.
_ROW_BYTES, _ROW_SHINGLES = 256, 512
_STEPS_PER_DOUBLING = 8
_BYTE_MAX = 255


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Documents match if their ``shingle_words``-word shingle sets have Jaccard similarity >= ``min_percent`` percent.

    The other settings only affect performance: count vectors have ``groups`` dimensions, a task shingles about
    ``shard_bytes`` of text at a time, and a tile holds about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    min_percent: int = 80
    groups: int = 128
    shard_bytes: int = 8 * 2**20
    tile_shingles: int = 2**20

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        if (
            min(self.shingle_words, self.groups, self.shard_bytes, self.tile_shingles)
            < 1
        ):
            raise ValueError("sizes must be positive")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of UTF-8 text."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = max(min(self.shingle_words, len(words)), 1)
        shifted = (
            words[offset : len(words) - width + 1 + offset] for offset in range(width)
        )
        hashes = np.sort(
            reduce(lambda acc, word: acc * _HASH_MULTIPLIER + word, shifted)
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (size_sum - overlap)

    def prefix_length(self, size: int) -> int:
        """Return one more than the maximum number of a set's shingles that can be missing from a matching set."""
        return size * (100 - self.min_percent) // 100 + 1


def cluster_duplicate_documents(
    docs: DataFrame,
    config: JaccardJoinConfig = JaccardJoinConfig(),
    key: str = "doc_id",
    text: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Return one row per input row with ``key``, ``n_shingles``, ``component_id`` (the minimum key in the connected
    component) and ``n_links`` (the number of matches).

    The full text is ASCII-lowercased and split on ASCII whitespace. Text shorter than a shingle forms one shingle;
    null or blank text has no shingles and no matches. The threshold is inclusive. Every row is a separate document, so
    duplicate rows match each other. A null key is never used as a component ID. Other columns are ignored, and empty
    input produces empty output.

    Counting links requires comparing every pair of distinct near-duplicates. If ``count_links`` is False, ``n_links``
    is omitted, and the members of a large group are compared only until they are known to be connected.
    """
    items = DedupItems(
        _build_shingle_profiles(
            docs.select(
                F.col(key).alias("key"),
                null_to_empty(text).cast("binary").alias("text"),
            ),
            config,
        )
    )
    shingle_sets = items.rows.filter("digest IS NOT NULL").select(
        "node", "n_shingles", "prefix", "shingles"
    )
    distinct_sets = shingle_sets.join(items.originals.select("node", "copies"), "node")

    # Small candidate groups share a block, where the R-tree separates them. An average block is half a tile.
    weight = F.greatest("n_shingles", F.lit(_ROW_SHINGLES)).alias("weight")
    size_band = F.floor(
        F.log("n_shingles") / math.log(100.1 / config.min_percent)
    ).alias("band")
    assignments = checkpoint_and_reset_stats(
        distinct_sets.join(_find_candidate_blocks(distinct_sets), "node").select(
            "node", "copies", "label", weight, size_band
        )
    )
    n_blocks = (
        2 * (assignments.agg(F.sum("weight")).first()[0] or 0) // config.tile_shingles
        + 1
    )
    blocks = assignments.withColumn(
        "block", F.pmod(F.xxhash64("label"), F.lit(n_blocks))
    ).drop("label")
    candidates = blocks.join(shingle_sets.select("node", "shingles"), "node")

    tiled_join = TiledSimilarityJoin(
        ["block"],
        config.tile_shingles,
        lambda left, right: _compare_tiles(left, right, config),
    )
    links = (
        tiled_join.all_links(candidates)
        if count_links
        else tiled_join.spanning_links(candidates)
    )
    clusters = items.classes(links).select(
        F.col("key").alias(key), "n_shingles", "component_id", "n_links"
    )
    return clusters if count_links else clusters.drop("n_links")


def _build_shingle_profiles(texts: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Return ``key`` and ``n_shingles`` per document, plus ``digest``, ``prefix`` and ``shingles`` if it may match.

    Each shard of documents pre-aggregates and packs its shingle counts, shuffles them to hash buckets, and gets back a
    one-byte log frequency per shingle. A shingle found in every document thus adds only one entry per shard to its
    bucket.
    """
    n_shards = (
        texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    ) // config.shard_bytes + 1
    # Salt with the input partition ID, which spreads even identical rows and is stable across task retries.
    shard = F.pmod(F.xxhash64("key", "text", F.spark_partition_id()), F.lit(n_shards))
    shards = repartition_across_cores(
        texts.withColumn("shard", shard), "shard"
    ).groupBy("shard")

    counts_schema = "bucket bigint, sender bigint, codes binary, counts binary"
    shard_counts = shards.applyInArrow(
        lambda docs: _count_shard_shingles(docs, config, n_shards), counts_schema
    )
    buckets = repartition_across_cores(shard_counts, "bucket").groupBy("bucket")
    frequencies = buckets.applyInArrow(
        _compute_log_frequencies, "sender bigint, bucket bigint, levels binary"
    )

    shingle_fields = StructType.fromDDL(
        "n_shingles bigint, digest binary, prefix array<bigint>, shingles binary"
    )
    profile_schema = StructType([texts.schema["key"], *shingle_fields])
    return shards.cogroup(frequencies.groupBy("sender")).applyInArrow(
        lambda docs, shard_frequencies: _choose_prefixes(
            docs, shard_frequencies, config, n_shards
        ),
        profile_schema,
    )


def _shingle_shard(
    docs: pa.Table, config: JaccardJoinConfig, n_buckets: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each document's shingle set, and a hash slot per shingle (upper 32 bits: bucket, lower 32 bits: code).

    Shingles that collide in a slot are counted together. This changes their order but not the matches, because prefix
    filtering is correct under any consistent ordering.
    """
    shingle_sets = [config.shingles(text.as_py()) for text in docs["text"]]
    hashes = np.concatenate(shingle_sets)
    return shingle_sets, ((hashes >> 32) % n_buckets << 32) | (hashes & 0xFFFFFFFF)


def _count_shard_shingles(
    docs: pa.Table, config: JaccardJoinConfig, n_buckets: int
) -> pa.Table:
    slots, counts = np.unique(
        _shingle_shard(docs, config, n_buckets)[1], return_counts=True
    )
    buckets, offsets = np.unique(slots >> 32, return_index=True)
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "sender": pa.repeat(docs["shard"][0], len(buckets)),
            "codes": _pack_binary(slots.astype(np.uint32), offsets),
            "counts": _pack_binary(
                np.minimum(counts, _BYTE_MAX).astype(np.uint8), offsets
            ),
        }
    )


def _compute_log_frequencies(received: pa.Table) -> pa.Table:
    """Return the quantised log of each received code's total count, in input order. 0 means a single occurrence."""
    _, inverse = np.unique(
        _unpack_binary(received["codes"], np.uint32), return_inverse=True
    )
    totals = np.bincount(inverse, _unpack_binary(received["counts"], np.uint8))
    log_freqs = np.minimum(
        np.ceil(_STEPS_PER_DOUBLING * np.log2(totals)), _BYTE_MAX
    ).astype(np.uint8)
    offsets = np.cumsum([0, *map(len, received["counts"].to_pylist())])[:-1]
    return received.select(["sender", "bucket"]).append_column(
        "levels", _pack_binary(log_freqs[inverse], offsets)
    )


def _choose_prefixes(
    docs: pa.Table, frequencies: pa.Table, config: JaccardJoinConfig, n_buckets: int
) -> pa.Table:
    """Select each set's prefix: its first shingles by ascending frequency and hash, excluding those unique to it."""
    shingle_sets, slots = _shingle_shard(docs, config, n_buckets)
    sizes = np.array(list(map(len, shingle_sets)), np.int64)
    unique_slots, inverse = np.unique(slots, return_inverse=True)
    log_freqs = _unpack_binary(frequencies.sort_by("bucket")["levels"], np.uint8)
    if len(log_freqs) != len(unique_slots):
        raise RuntimeError(
            "the documents changed between two readings; store them before joining"
        )
    prefixes, packed_sets = [], []
    for shingles, doc_log_freqs in zip(
        shingle_sets, np.split(log_freqs[inverse], sizes.cumsum()[:-1])
    ):
        rarest = np.argsort(doc_log_freqs, kind="stable")[
            : config.prefix_length(len(shingles))
        ]
        prefixes.append(shingles[rarest[doc_log_freqs[rarest] > 0]].view(np.int64))
        packed_sets.append(shingles.tobytes() if len(prefixes[-1]) else None)
    return pa.table(
        {
            "key": docs["key"],
            "n_shingles": sizes,
            "digest": pa.array(
                [packed and xxhash.xxh3_128_digest(packed) for packed in packed_sets],
                pa.binary(),
            ),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shingles": pa.array(packed_sets, pa.binary()),
        }
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [part.tobytes() for part in np.split(values, offsets)[1:]], pa.binary()
    )


def _unpack_binary(parts: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), dtype)


def _find_candidate_blocks(distinct_sets: DataFrame) -> DataFrame:
    """Return a connected component ``label`` for each ``node`` that shares a prefix shingle with another node."""
    postings = distinct_sets.select("node", F.explode("prefix").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    # Checkpoint so that adaptive query execution can split the join when a very common shingle causes skew.
    hubs = checkpoint_and_reset_stats(shingle_stats.filter("n > 1").drop("n"))
    edges = (
        postings.join(hubs, "shingle")
        .filter("node <> hub")
        .selectExpr("node AS a", "hub AS b")
    )
    return connected_components(edges.distinct())


def _compare_tiles(
    left: pa.Table, right: pa.Table, config: JaccardJoinConfig
) -> np.ndarray:
    """Index the right tile, probe it with the left tile's sets, and verify the candidates by exact overlap."""
    shingle_sets = [
        np.frombuffer(packed, np.uint64)
        for tile in (left, right)
        for packed in tile["shingles"].to_pylist()
    ]
    sizes = np.array(list(map(len, shingle_sets)))
    points = build_count_vectors(shingle_sets, config.groups)
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    encoded_sets = np.split(shingle_ids, sizes.cumsum()[:-1])
    is_member = np.zeros(len(vocabulary), np.int32)

    match_mask = np.zeros((len(left), len(right)), bool)
    for left_rows, right_rows, candidate_mask in CountTree(points[len(left) :]).search(
        points[: len(left)], config.enough
    ):
        probes = np.concatenate([encoded_sets[row] for row in left_rows])
        offsets = sizes[left_rows].cumsum() - sizes[left_rows]
        for column in np.flatnonzero(candidate_mask.any(axis=0)):
            right_set = encoded_sets[len(left) + right_rows[column]]
            is_member[right_set] = 1
            overlaps = np.add.reduceat(
                is_member[probes], offsets, dtype=np.int32
            ).astype(np.int64)
            is_member[right_set] = 0
            match_mask[left_rows, right_rows[column]] = candidate_mask[
                :, column
            ] & config.enough(overlaps, sizes[left_rows] + len(right_set))
    return match_mask
