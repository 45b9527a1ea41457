"""Binary quantization of vectors, and an index for exact Hamming radius search over the resulting codes.

Codes are learned with iterative quantization (Gong and Lazebnik, 2011) and indexed with multi-index hashing
(Norouzi, Punjani and Fleet, 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lendrank.llm.words import concat_ranges, running_total

MAX_BITS = 64
_MAX_SUBSTRING_BITS = 16
_ROTATION_ITERATIONS = 30
_CHUNK_SIZE = 1 << 14

Matches = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of query indices and matching row indices."""


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer that sets bit b when a vector minus `centre` has a positive projection on `projection[:, b]`."""

    centre: np.ndarray
    projection: np.ndarray

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.projection.shape[1]

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return self.projection.shape[0]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row of `vectors` as a binary code packed into a uint64."""
        sign_bits = (vectors - self.centre) @ self.projection > 0
        return (sign_bits << np.arange(self.bits, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )


def fit_quantizer(sample: np.ndarray, seed: int = 0) -> Quantizer:
    """Fit an ITQ quantizer: apply PCA, then learn a rotation that minimizes the quantization error."""
    bits = min(MAX_BITS, sample.shape[1])
    mean = sample.sum(axis=0) / max(1, len(sample))
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -bits:]
    projected = centred @ components
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits))).Q
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return Quantizer(mean, components @ rotation)


def max_angles_by_radius(bits: int, confidence: float) -> np.ndarray:
    """For each Hamming radius, return the largest angle at which two vectors' codes are within it at `confidence`.

    Each hyperplane separates two vectors with probability angle / pi. No angle guarantees a match, so a confidence of
    1 or more returns -1 for every radius.
    """
    if confidence >= 1:
        return np.full(bits + 1, -1.0)
    flip_prob = np.linspace(0, 1, 1001)
    distances = np.arange(bits + 1)[:, None]
    binomial_coeffs = np.array([[float(math.comb(bits, k))] for k in range(bits + 1)])
    cdf = np.cumsum(
        binomial_coeffs * flip_prob**distances * (1 - flip_prob) ** (bits - distances),
        axis=0,
    )
    return np.pi * np.where(cdf >= confidence, flip_prob, 0).max(axis=1)


class MultiIndex:
    """Multi-index hash that splits codes into substrings of about log2(n) bits, with one lookup table per substring.

    A search proceeds in *steps*. Tables are probed round-robin, and each round flips one more bit. A code not found by
    step r differs in more bits than were flipped in every substring, and those differences sum to more than r.
    Steps 0 to r therefore find every code within Hamming radius r.
    """

    def __init__(self, codes: np.ndarray, bits: int):
        self.codes = codes
        n_tables = math.ceil(
            bits / min(_MAX_SUBSTRING_BITS, max(1, len(codes).bit_length()))
        )
        boundaries = [bits * i // n_tables for i in range(n_tables + 1)]
        self.tables = [
            _SubstringTable(codes, start, end - start)
            for start, end in pairwise(boundaries)
        ]

    def steps(self, flip_counts: range) -> range:
        """Return the search steps that correspond to the given range of bit-flip counts."""
        return range(
            flip_counts.start * len(self.tables), flip_counts.stop * len(self.tables)
        )

    def probe(
        self, queries: np.ndarray, radii: np.ndarray, step: int
    ) -> Iterator[Matches]:
        """Yield the matches within each query's radius that are first found at this step, in size-bounded chunks."""
        n_flips, table_index = divmod(step, len(self.tables))
        active_indices = np.flatnonzero(radii >= step)
        for local_indices, row_indices in self.tables[table_index].probe(
            queries[active_indices], n_flips
        ):
            query_indices = active_indices[local_indices]
            diff_bits = self.codes[row_indices] ^ queries[query_indices]
            within_radius = np.flatnonzero(
                np.bitwise_count(diff_bits) <= radii[query_indices]
            )
            new_matches = within_radius[
                self._first_steps(diff_bits[within_radius]) == step
            ]
            yield query_indices[new_matches], row_indices[new_matches]

    def _first_steps(self, diff_bits: np.ndarray) -> np.ndarray:
        flip_counts = np.array(
            [np.bitwise_count(table.substrings(diff_bits)) for table in self.tables],
            np.int64,
        )
        return (
            flip_counts * len(self.tables) + np.arange(len(self.tables))[:, None]
        ).min(axis=0)


class _SubstringTable:
    def __init__(self, codes: np.ndarray, shift: int, width: int):
        self.shift = np.uint64(shift)
        self.mask = np.uint64((1 << width) - 1)
        keys = self.substrings(codes)
        self.rows = np.argsort(keys)
        self.sizes = np.bincount(keys, minlength=1 << width)
        self.starts = running_total(self.sizes)
        self.set_bits = np.bitwise_count(np.arange(1 << width))

    def substrings(self, codes: np.ndarray) -> np.ndarray:
        return ((codes >> self.shift) & self.mask).astype(np.int64)

    def probe(self, queries: np.ndarray, n_flips: int) -> Iterator[Matches]:
        """Yield the rows whose substring differs from a query's in exactly `n_flips` bits."""
        masks = np.flatnonzero(self.set_bits == n_flips)
        for batch in _chunk_indices(np.full(len(queries), len(masks))):
            keys = (self.substrings(queries[batch])[:, None] ^ masks).ravel()
            hits = np.flatnonzero(self.sizes[keys])
            query_indices = batch[hits // len(masks)]
            starts = self.starts[keys[hits]]
            sizes = self.sizes[keys[hits]]
            for chunk in _chunk_indices(sizes):
                yield np.repeat(query_indices[chunk], sizes[chunk]), self.rows[
                    concat_ranges(starts[chunk], sizes[chunk])
                ]


def _chunk_indices(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Split indices into contiguous chunks whose total size, excluding the last item, is below `_CHUNK_SIZE`."""
    chunk_starts = np.flatnonzero(
        np.diff(running_total(sizes)[:-1] // _CHUNK_SIZE, prepend=-1)
    )
    return (np.arange(*bounds) for bounds in pairwise([*chunk_starts, len(sizes)]))
