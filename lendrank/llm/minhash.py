"""Word shingling and MinHash LSH banding tuned for a target recall."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendrank.errors import SettingsError
from lendrank.llm.words import ngram_hashes, mix_bits, split_words


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets are a candidate pair if all `rows` MinHash values match in at least one band."""

    bands: int
    rows: int

    def candidate_probability(
        self, similarity: float | np.ndarray
    ) -> float | np.ndarray:
        """Return the probability that two sets with this Jaccard similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a (texts, bands) matrix of 64-bit band hashes. Every text must have at least one shingle."""
        values = (shingles >> 32).astype(np.uint32)
        seeds = mix_bits(
            mix_bits(np.arange(1, 2 * self.bands * self.rows + 1, dtype=np.uint64))
        ).astype(np.uint32)
        hashes = np.tile(np.arange(self.bands, dtype=np.uint64), (len(offsets) - 1, 1))
        permuted = np.empty_like(values)
        for hash_idx, (multiplier, addend) in enumerate(seeds.reshape(-1, 2)):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += addend
            band = hash_idx // self.rows
            hashes[:, band] = mix_bits(hashes[:, band]) + np.minimum.reduceat(
                permuted, offsets[:-1]
            )
        return mix_bits(hashes).view(np.int64)


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the banding with the fewest false positives among those that reach `recall` at `threshold`."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise SettingsError(
            "The threshold must lie in (0, 1] and the recall in (0, 1)."
        )
    feasible_bandings = []
    for rows in range(1, max_hashes + 1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )
        if bands * rows > max_hashes:
            break
        feasible_bandings.append(Banding(bands, rows))
    if not feasible_bandings:
        raise SettingsError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}."
        )
    similarity_grid = np.linspace(0, threshold, 200)
    return min(
        feasible_bandings,
        key=lambda banding: banding.candidate_probability(similarity_grid).sum(),
    )


def compute_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all lowercased `width`-word shingles, and each text's offset into them.

    A text shorter than `width` yields a single shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    return ngram_hashes(padded, words.offsets + np.append(0, np.cumsum(padding)), width)
