"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003), implemented as column expressions."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import let, null_to_empty

# Matches a word, or a single Chinese or Japanese character, since those scripts do not separate words with spaces.
TOKEN_PATTERN = r"[^\x20\x09-\x0D⺀-鿿]+|[⺀-鿿]"


@dataclass(frozen=True)
class Winnowing:
    """Hash every k-gram of tokens and select the minimum of every ``window`` consecutive hashes.

    Two texts that share ``k + window - 1`` consecutive tokens share a selected hash within that passage, while
    a shared run of fewer than ``k`` tokens never matches. About ``2 / (window + 1)`` of the hashes are selected.
    """

    k: int = 5
    window: int = 8

    def __post_init__(self):
        if not (1 <= self.k <= 24 and self.window >= 1):
            raise ValueError("k must be from 1 to 24, and the window at least 1")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the whole text's selected hashes in order, as structs of ``hash`` and the first token's ``position``.

        Ties within a window go to the rightmost minimum. The amount and type of whitespace are ignored. A text with
        fewer than ``k`` tokens forms one k-gram, and fewer than ``window`` k-grams form one window. A null or blank
        text has an empty fingerprint.
        """
        tokens = F.regexp_extract_all(null_to_empty(text), F.lit(TOKEN_PATTERN), 0)
        # Leave the top k bits clear for the left shifts in the k-gram hash.
        token_hashes = F.transform(
            tokens, lambda token: F.shiftrightunsigned(F.xxhash64(token), self.k)
        )
        return let(let(token_hashes, self._gram_hashes), self._select)

    def _gram_hashes(self, token_hashes: Column) -> Column:
        """Compute the rolling hash ``next = (hash ^ outgoing << k - 1) << 1 ^ incoming``, unrolled at each position."""

        def hash_all_grams(padded: Column) -> Column:
            def hash_gram(start: Column) -> Column:
                incoming = (padded[start + offset] for offset in range(1, self.k))
                return reduce(
                    lambda acc, token_hash: F.shiftleft(acc, 1).bitwiseXOR(token_hash),
                    incoming,
                    padded[start],
                )

            return F.transform(_indices(F.size(padded) - self.k + 1), hash_gram)

        pad_length = F.when(
            F.size(token_hashes) > 0, self.k - F.size(token_hashes)
        ).otherwise(0)
        return let(
            F.concat(token_hashes, F.array_repeat(F.lit(0).cast("bigint"), pad_length)),
            hash_all_grams,
        )

    def _select(self, hashes: Column) -> Column:
        """Find each window's minimum by merging windows of half its width, which takes log2(window) steps."""

        def widen_windows(min_indices: Column, shift: int) -> Column:
            def merge_windows(previous_indices: Column) -> Column:
                def pick_min_index(left: Column, start: Column) -> Column:
                    right = F.get(previous_indices, start + shift)
                    return F.when(hashes[right] <= hashes[left], right).otherwise(left)

                return F.transform(previous_indices, pick_min_index)

            return let(min_indices, merge_windows)

        min_indices, width = _indices(F.size(hashes)), 1
        while width < self.window:
            shift = min(width, self.window - width)
            min_indices, width = widen_windows(min_indices, shift), width + shift
        selected_indices = F.array_distinct(
            F.slice(
                min_indices, 1, F.greatest(F.size(hashes) - self.window + 1, F.lit(1))
            )
        )
        return F.transform(
            selected_indices,
            lambda i: F.struct(hashes[i].alias("hash"), i.alias("position")),
        )


def fingerprint_documents(
    docs: DataFrame,
    winnowing: Winnowing = Winnowing(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key`` and ``fingerprint`` for each input row, without a shuffle; see :meth:`Winnowing.fingerprint`.

    Null and duplicate keys are preserved, other columns are ignored, and empty input produces empty output.
    """
    return docs.select(key, winnowing.fingerprint(text).alias("fingerprint"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, from 0 to 1. Two empty fingerprints score 1."""
    intersection = F.array_intersect(left.hash, right.hash)
    union = F.array_union(left.hash, right.hash)
    return F.coalesce(F.try_divide(F.size(intersection), F.size(union)), F.lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as comma-separated ``hash:position`` pairs, with hex hashes and decimal positions."""
    return F.array_join(
        F.transform(
            fingerprint,
            lambda entry: F.concat_ws(":", F.hex(entry.hash), entry.position),
        ),
        ",",
    )


def _indices(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
