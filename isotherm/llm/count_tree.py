"""An R-tree over count vectors for set similarity search (based on Zhang, Wu, Wang and Xing 2020).

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The overlap of two sets
is at most the sum of their element-wise minima. The same sum against the upper corner of a bounding box gives an upper
bound for every set in the box.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

_LEAF_SIZE = 16
_FANOUT = 8
# Above this ratio of largest to smallest set size, split a node by size, which separates better than any one dimension.
_SIZE_SPREAD = 1.1

# Takes the overlap of two sets and the sum of their sizes, and returns whether they meet the similarity threshold.
OverlapPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def build_count_vectors(token_sets: Sequence[np.ndarray], n_groups: int) -> np.ndarray:
    """Build one count vector per set of 64-bit token hashes, using the smallest dtype that holds the counts."""
    points = np.array(
        [
            np.bincount((tokens >> 32).astype(np.int64) % n_groups, minlength=n_groups)
            for tokens in token_sets
        ]
    )
    return points.astype(np.min_scalar_type(points.max()))


class CountTree:
    """An R-tree node, bulk-loaded top-down from the rows of ``points`` at ``indices``."""

    def __init__(self, points: np.ndarray, indices: np.ndarray | None = None):
        self._members = np.arange(len(points)) if indices is None else indices
        self._points = points[self._members]
        self._sizes = _row_sums(self._points)
        self._upper = self._points.max(axis=0)
        self._children = [
            CountTree(points, self._members[part]) for part in self._split()
        ]

    def search(
        self, queries: np.ndarray, predicate: OverlapPredicate
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each matching leaf, yield query indices, point indices and a mask of pairs passing the overlap bound."""
        sizes = _row_sums(queries)
        stack = [(self, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            rows = rows[
                predicate(
                    _row_sums(np.minimum(queries[rows], node._upper)),
                    sizes[rows] + node._sizes.min(),
                )
            ]
            if not len(rows):
                continue
            stack += [(child, rows) for child in node._children]
            if not node._children:
                upper_bounds = _row_sums(np.minimum(queries[rows, None], node._points))
                candidate_mask = predicate(
                    upper_bounds, sizes[rows, None] + node._sizes
                )
                if (has_candidates := candidate_mask.any(axis=1)).any():
                    yield rows[has_candidates], node._members, candidate_mask[
                        has_candidates
                    ]

    def _split(self) -> list[np.ndarray]:
        if len(self._members) <= _LEAF_SIZE:
            return []
        if self._sizes.max() > _SIZE_SPREAD * self._sizes.min():
            sort_keys = self._sizes
        else:
            sort_keys = self._points[
                :, np.argmax(self._upper - self._points.min(axis=0))
            ]
        return np.array_split(
            np.argsort(sort_keys), min(_FANOUT, -(-len(sort_keys) // _LEAF_SIZE))
        )


def _row_sums(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=-1, dtype=np.uint32).astype(np.int64)
