"""Score toxicity by compression distance: toxic text compresses better with a dictionary trained on toxic text.

Zstandard's built-in trainer selects frequent segments, which are largely the same in both classes. Here each
dictionary holds the segments that are *discriminative* for its class, so common wording cancels out and a single
insult is detectable.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.calibration import fit_logistic, sigmoid
from isotherm.llm.columns import null_to_empty

# Also the compressor's minimum match length, so a segment cannot match partially.
_SEGMENT_BYTES = 6
# Below 64 literal bytes Zstandard skips entropy coding, so only dictionary matches affect a window's compressed size.
_WINDOW_BYTES = 56
_STRIDE_BYTES = _WINDOW_BYTES - _SEGMENT_BYTES + 1
# Makes every window compressible. A window that compresses too little would be stored raw, hiding its savings.
_PADDING = b"\x01" * 24
_PASSAGE_WINDOWS = 16
# Candidate thresholds, in bytes saved, for flagging a window as toxic. Calibration selects one.
_MIN_SAVING_CANDIDATES = (1, 2, 3)
_N_FEATURES = 5
_N_FOLDS = 4
# Caps a segment's count per text. A stem that recurs in several insults can still be significant with few labels,
# but a line repeated within one text cannot.
_MAX_REPEATS = 3
_MAX_SLICE_BYTES = 4 * 2**20
_NEVER_TOXIC_WEIGHTS = (-50.0, 0.0, 0.0, 0.0, 0.0)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(_N_FOLDS) for label in ("ordinary", "toxic")
]


@dataclass(frozen=True)
class DictionaryTrainingConfig:
    """Settings for training dictionaries of up to ``max_segments`` segments each on up to ``max_documents`` texts.

    A segment is selected for a class if it is at least ``min_ratio`` times as frequent there as in the other class,
    its likelihood-ratio statistic is at least ``min_significance``, and its count exceeds the per-text cap.
    """

    max_documents: int = 20_000
    max_segments: int = 4096
    min_ratio: float = 7.0
    min_significance: float = 20.0


@dataclass(frozen=True)
class CompressionDictionaries:
    """Two raw-content Zstandard dictionaries, one per class."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For each text, yield the bytes saved per window by the toxic dictionary relative to the ordinary one."""
        compress_ordinary = _create_compressor(self.ordinary).compress
        compress_toxic = _create_compressor(self.toxic).compress
        for text in map(_normalise_text, texts):
            starts = range(0, max(len(text) - _SEGMENT_BYTES + 1, 1), _STRIDE_BYTES)
            windows = (
                text[start : start + _WINDOW_BYTES] + _PADDING for start in starts
            )
            yield np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with ``weights`` over features of the windows that save at least ``min_saving`` bytes."""

    dictionaries: CompressionDictionaries
    min_saving: int
    weights: tuple[float, ...]

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, based on all its windows. Null is treated as empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = [
                _compression_features(savings, self.min_saving)
                for savings in self.dictionaries.savings(texts)
            ]
            return pa.array(
                sigmoid(
                    (np.reshape(features, (-1, _N_FEATURES)) * self.weights).sum(axis=1)
                )
            )

        return toxicity(null_to_empty(text))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key`` and a ``score`` from 0 to 1 for each input row, without a shuffle.

    All texts without a toxic window, including null and empty ones, get the same score. Null and duplicate keys are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select(key, model.score(text).alias("score"))


def train_toxicity_model(
    labelled_df: DataFrame,
    config: DictionaryTrainingConfig = DictionaryTrainingConfig(),
) -> ToxicityModel:
    """Train a model on the columns ``text`` and ``toxic``. Rows without a label are ignored.

    The threshold and probabilities are calibrated on all labelled texts, using out-of-fold dictionaries.
    Exact duplicates and most near-duplicates count once. With no toxic examples, every score is effectively 0.
    """
    valid_df = labelled_df.select(
        null_to_empty("text").alias("text"), F.col("toxic").cast("boolean")
    ).dropna()
    examples = valid_df.withColumn(
        "family", _sentence_minhash(F.col("text"))
    ).withColumn("fold", F.pmod("family", F.lit(_N_FOLDS)))
    segments, counts, totals = _count_segments(
        _sample_examples(examples, config.max_documents), config
    )

    def train_on_folds(folds: np.ndarray) -> CompressionDictionaries:
        return _build_dictionaries(
            segments, counts[:, folds].sum(axis=1), totals[folds].sum(axis=0), config
        )

    all_folds = np.arange(_N_FOLDS)
    min_saving, weights = _calibrate(
        examples, [train_on_folds(np.delete(all_folds, fold)) for fold in all_folds]
    )
    return ToxicityModel(train_on_folds(all_folds), min_saving, weights)


def _sentence_minhash(text: Column) -> Column:
    """Compute a MinHash over the text's sentences, so that near-duplicates usually get the same value."""
    sentences = F.regexp_extract_all(text, F.lit(r"[^.\n]{40,}"), 0)
    return F.xxhash64(
        F.coalesce(
            F.array_min(F.transform(sentences, lambda s: F.xxhash64(s))),
            F.xxhash64(text),
        )
    )


def _sample_examples(examples: DataFrame, max_documents: int) -> DataFrame:
    sampled_keys = (
        examples.select("family", "toxic")
        .distinct()
        .orderBy("family", "toxic")
        .limit(max_documents)
    )
    sample_df = examples.join(
        F.broadcast(sampled_keys), ["family", "toxic"], "left_semi"
    )
    return sample_df.groupBy("family", "fold", "toxic").agg(F.min("text").alias("text"))


def _count_segments(
    sample_df: DataFrame, config: DictionaryTrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate segments, their counts by fold and class, and the matching totals over all segments."""
    schema = ", ".join(f"{name} bigint" for name in ("segment", *_COUNT_COLUMNS))
    sum_exprs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    counts_df = (
        sample_df.mapInArrow(_count_batches, schema)
        .groupBy("segment")
        .agg(*sum_exprs)
        .persist()
    )
    try:
        totals = np.array(
            [total or 0 for total in counts_df.agg(*sum_exprs).first()]
        ).reshape(_N_FOLDS, 2)
        n_ordinary, n_toxic = (
            sum(map(F.col, _COUNT_COLUMNS[label::2])) for label in (0, 1)
        )
        odds = float((totals[:, 1].sum() + 1) / (totals[:, 0].sum() + 1))
        # Use looser thresholds than the final filter, which is also applied with each fold held out.
        min_ratio = config.min_ratio / 2
        min_significance = config.min_significance / 2
        is_toxic_candidate = (n_toxic >= n_ordinary * odds * min_ratio) & (
            2 * n_toxic * float(np.log1p(1 / odds)) >= min_significance
        )
        is_ordinary_candidate = (n_ordinary * odds >= n_toxic * min_ratio) & (
            2 * n_ordinary * float(np.log1p(odds)) >= min_significance
        )
        candidates_df = counts_df.filter(
            is_toxic_candidate | is_ordinary_candidate
        ).orderBy(F.desc(n_toxic + n_ordinary * odds), "segment")
        table = candidates_df.limit(64 * config.max_segments).toArrow()
    finally:
        counts_df.unpersist()
    counts = np.column_stack([table[name].to_numpy() for name in _COUNT_COLUMNS])
    return table["segment"].to_numpy(), counts.reshape(-1, _N_FOLDS, 2), totals


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(_split_batch, batches)):
        segments_per_text = [
            _extract_segments(_normalise_text(text)) for text in batch["text"]
        ]
        column_indices = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy(
            zero_copy_only=False
        )
        packed_keys = np.concatenate(segments_per_text) * len(
            _COUNT_COLUMNS
        ) + np.repeat(column_indices, list(map(len, segments_per_text)))
        unique_keys, key_counts = np.unique(packed_keys, return_counts=True)
        segments, row_indices = np.unique(
            unique_keys // len(_COUNT_COLUMNS), return_inverse=True
        )
        counts = np.zeros((len(_COUNT_COLUMNS), len(segments)), np.int64)
        counts[unique_keys % len(_COUNT_COLUMNS), row_indices] = key_counts
        yield pa.record_batch([segments, *counts], ["segment", *_COUNT_COLUMNS])


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of a few megabytes, because counting needs many times the memory of the input."""
    _, starts = np.unique(
        np.cumsum(pc.binary_length(batch["text"])) // _MAX_SLICE_BYTES,
        return_index=True,
    )
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def _extract_segments(text: bytes) -> np.ndarray:
    """Return the segments as little-endian integers, keeping at most ``_MAX_REPEATS`` occurrences of each."""
    words = np.ndarray(
        max(len(text) - _SEGMENT_BYTES + 1, 0), "<i8", text + bytes(8), strides=1
    )
    segments = np.sort(words & (256**_SEGMENT_BYTES - 1))
    head = segments[:_MAX_REPEATS]
    tail = segments[_MAX_REPEATS:]
    return np.concatenate([head, tail[tail != segments[:-_MAX_REPEATS]]])


def _build_dictionaries(
    segments: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    config: DictionaryTrainingConfig,
) -> CompressionDictionaries:
    """Build one dictionary per class. ``totals`` and each segment's row of ``counts`` are (ordinary, toxic) pairs."""
    class_priors = (totals + 1) / (totals + 1).sum()
    expected = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
    significance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    rates = counts / class_priors

    def build_dictionary(label: int) -> bytes:
        is_discriminative = (
            rates[:, label] >= config.min_ratio * rates[:, 1 - label]
        ) & (counts[:, label] > _MAX_REPEATS)
        indices = np.flatnonzero(
            is_discriminative & (significance >= config.min_significance)
        )
        # Put the most significant segments last, where match offsets are smallest and cheapest to encode.
        top_segments = segments[
            indices[np.argsort(significance[indices], kind="stable")][
                -config.max_segments :
            ]
        ]
        return b"\0".join(
            [
                bytes(8),
                *(
                    int(segment).to_bytes(_SEGMENT_BYTES, "little")
                    for segment in top_segments
                ),
                bytes(8),
            ]
        )

    return CompressionDictionaries(build_dictionary(0), build_dictionary(1))


def _calibrate(
    examples: DataFrame, dictionaries_by_fold: list[CompressionDictionaries]
) -> tuple[int, tuple[float, ...]]:
    """Return the threshold and weights with the lowest loss. Features are rounded to bound the histogram size."""

    @F.arrow_udf("array<array<double>>")
    def compute_features_by_threshold(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(_MIN_SAVING_CANDIDATES), _N_FEATURES))
        for fold, dictionaries in enumerate(dictionaries_by_fold):
            row_indices = np.flatnonzero(folds.to_numpy() == fold)
            for row_index, savings in zip(
                row_indices, dictionaries.savings(texts.take(row_indices))
            ):
                features[row_index] = [
                    _compression_features(savings, min_saving)
                    for min_saving in _MIN_SAVING_CANDIDATES
                ]
        return pa.array(features.round(1).tolist(), pa.list_(pa.list_(pa.float64())))

    exploded_features = F.posexplode(
        compute_features_by_threshold("text", "fold")
    ).alias("at", "evidence")
    features_df = examples.select("family", "toxic", exploded_features)
    histogram = sorted(
        features_df.groupBy("at", "evidence", "toxic")
        .agg(F.count_distinct("family"))
        .collect()
    )
    if not any(row.toxic for row in histogram):
        return _MIN_SAVING_CANDIDATES[0], _NEVER_TOXIC_WEIGHTS
    threshold_indices, features, labels, counts = map(np.array, zip(*histogram))
    fits = [
        fit_logistic(
            features[threshold_indices == i],
            labels[threshold_indices == i],
            counts[threshold_indices == i],
        )
        for i in range(len(_MIN_SAVING_CANDIDATES))
    ]
    best_index = int(np.argmin([loss for _, loss in fits]))
    return _MIN_SAVING_CANDIDATES[best_index], tuple(fits[best_index][0].tolist())


def _compression_features(savings: np.ndarray, min_saving: int) -> list[float]:
    """Return an intercept, a toxic-window flag, and the logs of total savings, peak passage savings and window count.

    Summing the toxic windows' savings, rather than counting them, separates consecutive insults from a chance match.
    """
    scaled_savings = np.where(savings >= min_saving, savings / min_saving, 0)
    if not scaled_savings.any():
        return [1.0, 0.0, 0.0, 0.0, 0.0]
    max_passage_savings = np.convolve(scaled_savings, np.ones(_PASSAGE_WINDOWS)).max()
    return [
        1.0,
        1.0,
        *np.log([scaled_savings.sum(), max_passage_savings, len(savings)]),
    ]


def _normalise_text(text: pa.Scalar) -> bytes:
    lowercased = text.as_buffer().to_pybytes().decode(errors="replace").lower()
    return f" {lowercased} ".encode().translate(_PUNCTUATION_TO_SPACE)


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_SEGMENT_BYTES,
        window_log=20,
        hash_log=17,
        chain_log=16,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
