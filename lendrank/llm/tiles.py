"""Compute exact Jaccard similarities within a *tile* (two bounded lists of texts) and condense the resulting links."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lendrank.llm.minhash import compute_shingle_hashes

_MATRIX_COLUMNS = 4_096


@dataclass(frozen=True)
class TileLinks:
    """A tile's similarity graph: sorted text ids, the copy count of each text, and links as index pairs into `ids`."""

    ids: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    similarities: np.ndarray

    def as_pairs(self) -> Iterator[tuple]:
        """Return (smaller id, larger id, similarity) for each link."""
        min_ids, max_ids = np.sort([self.ids[self.left], self.ids[self.right]], axis=0)
        return zip(
            min_ids.tolist(), max_ids.tolist(), self.similarities.tolist(), strict=True
        )

    def as_forest(self) -> Iterator[tuple]:
        """Return (id, smallest id in its connected component, linked document count) per linked text, within this tile."""
        src = np.append(self.left, self.right)
        dst = np.append(self.right, self.left)
        counts = np.zeros(len(self.ids), np.int64)
        np.add.at(counts, src, self.copies[dst])
        roots = np.arange(len(self.ids))
        while (roots[src] != roots[dst]).any():
            np.minimum.at(roots, src, roots[dst])
            roots = roots[roots]
        return zip(
            *(
                values[counts > 0].tolist()
                for values in (self.ids, self.ids[roots], counts)
            ),
            strict=True,
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text. Every text must contain at least one word."""
    shingles, offsets = compute_shingle_hashes(texts, shingle_size)
    sorted_shingles = (np.sort(shingles[start:end]) for start, end in pairwise(offsets))
    return [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_shingles
    ]


def jaccard(first: np.ndarray, second: np.ndarray) -> float:
    """Return the exact Jaccard similarity of two sets."""
    intersection_size = len(np.intersect1d(first, second, assume_unique=True))
    return intersection_size / (len(first) + len(second) - intersection_size)


def jaccard_matrix(
    shingle_sets: list[np.ndarray], left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between the sets at `left_indices` and those at `right_indices`.

    Only shingles that appear in multiple sets are included in the matrix product.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_first = np.append(True, np.diff(shingles[order]) != 0)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(left_indices), len(right_indices)))
    chunk_starts = np.flatnonzero(np.diff(columns // _MATRIX_COLUMNS, prepend=-1))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersection_sizes += incidence[left_indices] @ incidence[right_indices].T
    return intersection_sizes / (
        sizes[left_indices, None] + sizes[right_indices] - intersection_sizes
    )
