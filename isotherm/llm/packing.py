"""Best-fit bin packing of documents into training sequences, separating duplicates and mixing sources."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.operators.partitioning import repartition_across_cores
from isotherm.workspace import checkpoint_and_reset_stats

_BINS_PER_SHARD = 2**24
_CHUNK_COLUMNS = ["identity", "source_code", "cluster_code", "total", "copy", "start"]


@dataclass(frozen=True)
class PackingConfig:
    """Per-bin limits: ``capacity`` tokens, ``per_source`` chunks per source and one chunk per duplicate cluster.

    Chunks are hash-partitioned into shards of about ``shard_pieces`` chunks, which are packed independently.
    """

    capacity: int = 2048
    per_source: int = 4
    shard_pieces: int = 4096

    def __post_init__(self):
        if (
            min(self.capacity, self.per_source, self.shard_pieces) < 1
            or self.shard_pieces > _BINS_PER_SHARD // 2
        ):
            raise ValueError(
                f"sizes must be positive, and a shard at most {_BINS_PER_SHARD // 2} pieces"
            )


@dataclass
class _Bin:
    """Bin state, with bitmasks of its ``clusters`` and of the sources at their limit (``full_sources``)."""

    clusters: int = 0
    full_sources: int = 0
    pieces_by_source: dict[int, int] = field(default_factory=dict)

    def admits(self, source_mask: int, cluster_mask: int) -> bool:
        return not (self.full_sources & source_mask or self.clusters & cluster_mask)

    def add(self, source_mask: int, cluster_mask: int, max_per_source: int) -> None:
        self.clusters |= cluster_mask
        self.pieces_by_source[source_mask] = (
            self.pieces_by_source.get(source_mask, 0) + 1
        )
        if self.pieces_by_source[source_mask] == max_per_source:
            self.full_sources |= source_mask


def best_fit(
    chunks: Iterable[tuple[int, int, int]], config: PackingConfig
) -> Iterator[tuple[int, int]]:
    """Yield ``(bin, offset)`` for each ``(size, source mask, cluster mask)``. A mask of 0 never conflicts.

    Open bins are sorted by remaining capacity. The search starts at the tightest fit and advances until a bin
    satisfies the source and cluster constraints. Ties go to the oldest bin.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in chunks:
        position = bisect_left(open_bins, (size, 0))
        while position < len(open_bins) and not bins[open_bins[position][1]].admits(
            source_mask, cluster_mask
        ):
            position += 1
        if position < len(open_bins):
            remaining, bin_index = open_bins.pop(position)
        else:
            remaining, bin_index = config.capacity, len(bins)
            bins.append(_Bin())
        bins[bin_index].add(source_mask, cluster_mask, config.per_source)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
        yield bin_index, config.capacity - remaining


def pack_sequences(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    key_col: str = "doc_id",
    token_count_col: str = "n_tokens",
    source_col: str = "source",
    cluster_col: str = "cluster",
) -> DataFrame:
    """Pack documents into bins and return one row per chunk.

    Output columns are ``bin_id``, ``offset``, ``key_col``, ``copy``, ``start``, ``n_tokens``, ``source`` and
    ``cluster``. A chunk begins at token ``start`` of its document and at ``offset`` in its bin. Only documents longer
    than a bin are split, into full bins plus a remainder, and every token is placed exactly once. Large chunks and
    duplicates are packed first, with ties broken by hash, so the result is independent of input partitioning.

    Duplicate rows are all packed, with ``copy`` as their zero-based index. A null source or cluster never conflicts,
    and null keys are preserved. A document without a positive token count yields one row with 0 tokens and a null
    bin. Other columns are ignored, and empty input produces empty output.
    """
    total_tokens = F.greatest(F.col(token_count_col).cast("bigint"), F.lit(0))
    normalized = docs.select(key_col, source_col, cluster_col, total_tokens).toDF(
        "key", "source", "cluster", "total"
    )
    distinct_docs = checkpoint_and_reset_stats(
        normalized.groupBy(*normalized.columns).agg(F.count("*").alias("copies"))
    )
    chunks_per_copy = F.greatest(F.ceil(F.col("total") / config.capacity), F.lit(1))
    n_shards = (
        distinct_docs.agg(F.sum(F.col("copies") * chunks_per_copy)).first()[0] or 0
    ) // config.shard_pieces + 1

    chunks = _split_into_chunks(distinct_docs, config).withColumn(
        "shard", F.pmod(F.xxhash64(*_CHUNK_COLUMNS), F.lit(n_shards))
    )
    schema = chunks.selectExpr("*", "0L AS bin_id", "0L AS offset").schema
    packed = (
        repartition_across_cores(chunks, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(shard, config), schema)
    )
    result = packed.select(
        "bin_id", "offset", "key", "copy", "start", "n_tokens", "source", "cluster"
    )
    placement_cols = {
        name: F.when(F.col("n_tokens") > 0, F.col(name))
        for name in ("bin_id", "offset")
    }
    return result.withColumns(placement_cols).withColumnRenamed("key", key_col)


def _split_into_chunks(distinct_docs: DataFrame, config: PackingConfig) -> DataFrame:
    def hash_or_null(name: str) -> Column:
        return F.when(F.col(name).isNotNull(), F.xxhash64(name))

    # Explode in two stages so that no single task generates every copy of a heavily duplicated row.
    last_copy = F.col("copies") - 1
    batch_size = config.shard_pieces
    batches = repartition_across_cores(
        distinct_docs.withColumn(
            "first", F.explode(F.sequence(F.lit(0), last_copy, F.lit(batch_size)))
        )
    )
    copies = batches.withColumn(
        "copy",
        F.explode(
            F.sequence("first", F.least(F.col("first") + batch_size - 1, last_copy))
        ),
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(config.capacity)
    )
    chunks = copies.drop("copies", "first").withColumn("start", F.explode(starts))
    return chunks.withColumns(
        {
            "n_tokens": F.least(
                F.col("total") - F.col("start"), F.lit(config.capacity)
            ),
            "identity": F.xxhash64("key"),
            "source_code": hash_or_null("source"),
            "cluster_code": hash_or_null("cluster"),
        }
    )


def _pack_shard(shard: pa.Table, config: PackingConfig) -> pa.Table:
    by_size = shard.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _CHUNK_COLUMNS)]
    )
    # Duplicates need separate bins, so pack them while many bins have space: right after chunks over half capacity.
    cluster_masks = _assign_bitmasks(by_size["cluster_code"])
    cluster_sizes = Counter(filter(None, cluster_masks))
    is_singleton = [cluster_sizes[mask] < 2 for mask in cluster_masks]
    is_small = 2 * by_size["n_tokens"].to_numpy() <= config.capacity
    chunks = by_size.take(np.lexsort((is_singleton, is_small)))

    chunk_specs = zip(
        chunks["n_tokens"].to_pylist(),
        _assign_bitmasks(chunks["source_code"]),
        _assign_bitmasks(chunks["cluster_code"]),
    )
    bin_indices, offsets = np.array(list(best_fit(chunk_specs, config))).T
    bin_ids = chunks["shard"].to_numpy() * _BINS_PER_SHARD + bin_indices
    return chunks.append_column("bin_id", [bin_ids]).append_column("offset", [offsets])


def _assign_bitmasks(hashes: pa.ChunkedArray) -> list[int]:
    """Assign a unique bit to each distinct hash in the shard so that masks never collide. Nulls map to 0."""
    indices = hashes.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if index is None else 1 << index for index in indices]
