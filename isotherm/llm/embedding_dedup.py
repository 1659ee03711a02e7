"""Find near-duplicate embeddings with an exact cosine join, pruning most pairs on the leading principal components."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.expressions import double_array
from isotherm.llm.columns import let
from isotherm.llm.tiles import DedupItems, TiledSimilarityJoin

# Well above the rounding error of a rotation. Cosines this close to the threshold are recomputed on the raw vectors.
_COSINE_TOLERANCE = 1e-9
_MAX_DIMS_PER_STEP = 64
# Once less than this fraction of a tile's pairs remain, per-pair dot products are faster than a matrix product.
_SPARSE_DENSITY_THRESHOLD = 1 / 64


@dataclass(frozen=True)
class CosineJoinConfig:
    """Vectors match at cosine similarity >= ``threshold``. A task compares two tiles of about ``tile_rows`` vectors."""

    threshold: float = 0.93
    tile_rows: int = 2048

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.tile_rows >= 1):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a tile at least one row"
            )


def cluster_duplicate_embeddings(
    vectors: DataFrame,
    config: CosineJoinConfig = CosineJoinConfig(),
    key: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Return one row per input row with ``key``, ``n_links`` (the number of matches), ``component_id`` (the minimum key
    in the connected component) and a ``kept`` flag.

    Vectors are compared in double precision with all others of the same length and ``label``, or just the same length
    if ``label`` is None. The threshold is inclusive. A row has no matches if its label is null, or its vector is null,
    empty, zero or has a null or non-finite element. Duplicate rows match each other and are kept or dropped together.
    A null key is never used as a component ID and is not kept. Other columns are ignored, and empty input produces
    empty output.
    """
    group = F.lit(0) if label is None else F.col(label)
    df = vectors.select(key, group, embedding).toDF("key", "group", "vector")
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("group").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    digest = F.struct(*(F.xxhash64(F.lit(seed), "group", "vector") for seed in (0, 1)))
    items = DedupItems(
        df.withColumn("digest", F.when(is_valid, digest)).withColumn(
            "length", F.size("vector")
        )
    )

    distinct_vectors = items.rows.select("node", "group", "length", "vector").join(
        items.originals["node", "copies"], "node"
    )
    basis = _principal_axes(items.rows.filter("digest IS NOT NULL"))
    candidates = _assign_bands(distinct_vectors, basis[:, 0], config).withColumn(
        "weight", F.lit(1)
    )
    tiled_join = TiledSimilarityJoin(
        ["group", "length"],
        config.tile_rows,
        lambda left, right: _compare_tiles(left, right, basis, config),
    )
    clusters = items.classes(tiled_join.all_links(candidates))
    is_representative = F.coalesce(F.col("key") == F.col("component_id"), F.lit(False))
    return clusters.select(
        F.col("key").alias(key),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


def _principal_axes(df: DataFrame) -> np.ndarray:
    """Return the principal axes as columns, in descending eigenvalue order.

    The axes are fitted to the normalised vectors of the most common length. The data is not centred, because only a
    pure rotation preserves cosine similarity. Vectors of other lengths are left unrotated.
    """
    most_common = (
        df.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    if most_common is None:
        return np.eye(1)
    vectors = df.filter(F.col("length") == most_common.length).select("vector")
    moments = (
        vectors.mapInArrow(_second_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    matrix = (
        moments.toArrow()
        .sort_by("cell")
        .column(1)
        .to_numpy()
        .reshape(most_common.length, most_common.length)
    )
    return np.linalg.eigh(matrix).eigenvectors[:, ::-1].copy()


def _second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    normalised_batches = (
        _normalise_rows(_to_scaled_matrix(batch["vector"]))
        for batch in batches
        if len(batch)
    )
    moments = np.ravel(sum((matrix.T @ matrix for matrix in normalised_batches), 0.0))
    yield pa.record_batch({"cell": np.arange(len(moments)), "moment": moments})


def _assign_bands(
    df: DataFrame, axis: np.ndarray, config: CosineJoinConfig
) -> DataFrame:
    """Add ``band`` by bucketing the projection onto the first axis, so matches fall in the same or adjacent bands."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def project_onto_axis(scaled: Column) -> Column:
        products = F.zip_with(
            scaled, double_array(axis), lambda x, y: F.coalesce(x * y, F.lit(0.0))
        )
        return F.try_divide(
            array_sum(products), F.sqrt(array_sum(F.transform(scaled, lambda x: x * x)))
        )

    vector = F.col("vector").cast("array<double>")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    projection = let(
        let(
            max_abs, lambda scale: F.transform(vector, lambda x: F.try_divide(x, scale))
        ),
        project_onto_axis,
    )
    return df.withColumn(
        "band",
        F.floor(projection / math.sqrt(2 - 2 * config.threshold + _COSINE_TOLERANCE)),
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, scaling each by a power of two to keep squares in range without changing cosines."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tiles(
    left: pa.Table, right: pa.Table, basis: np.ndarray, config: CosineJoinConfig
) -> np.ndarray:
    raw_left = _to_scaled_matrix(left["vector"])
    raw_right = _to_scaled_matrix(right["vector"])
    a, b = (
        (
            _normalise_rows(raw) @ basis
            if raw.shape[1] == len(basis)
            else _normalise_rows(raw)
        )
        for raw in (raw_left, raw_right)
    )
    rows, columns, cosines = find_similar_pairs(
        a, b, config.threshold - _COSINE_TOLERANCE
    )
    for pair in np.flatnonzero(cosines < config.threshold + _COSINE_TOLERANCE):
        u = raw_left[rows[pair]]
        v = raw_right[columns[pair]]
        cosines[pair] = u @ v / math.sqrt((u @ u) * (v @ v))
    match_mask = np.zeros((len(a), len(b)), bool)
    match_mask[rows, columns] = cosines >= config.threshold
    return match_mask


def find_similar_pairs(
    a: np.ndarray, b: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices into ``a`` and ``b``, and dot products, for pairs with a dot product >= ``threshold``.

    Dot products are accumulated a few dimensions at a time. The remaining dimensions can add at most the product of
    their norms (Cauchy-Schwarz), so a pair is pruned as soon as this upper bound falls below the threshold.
    """
    step = min(-(-a.shape[1] // 4), _MAX_DIMS_PER_STEP)
    dim_slices = (slice(start, start + step) for start in range(0, a.shape[1], step))

    def compute_residual_norms(dims: slice) -> list[np.ndarray]:
        return [np.linalg.norm(matrix[:, dims.stop :], axis=1) for matrix in (a, b)]

    products = np.zeros((len(a), len(b)))
    for dims in dim_slices:
        products += a[:, dims] @ b[:, dims].T
        candidate_mask = products >= threshold - np.outer(*compute_residual_norms(dims))
        if (
            np.count_nonzero(candidate_mask)
            < _SPARSE_DENSITY_THRESHOLD * candidate_mask.size
        ):
            break
    (rows, columns), products = np.nonzero(candidate_mask), products[candidate_mask]
    for dims in dim_slices:
        products += np.einsum("ij,ij->i", a[rows, dims], b[columns, dims])
        residual_a, residual_b = compute_residual_norms(dims)
        candidate_mask = products >= threshold - residual_a[rows] * residual_b[columns]
        rows = rows[candidate_mask]
        columns = columns[candidate_mask]
        products = products[candidate_mask]
    return rows, columns, products
