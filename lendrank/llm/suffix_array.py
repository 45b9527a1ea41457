"""Word-level suffix arrays and maximal repeat detection for a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendrank.llm.words import TokenizedBatch, running_total, offsets_to_text_indices


class MaximalRepeat(NamedTuple):
    """A word sequence that occurs multiple times in one text and cannot be extended without losing an occurrence."""

    text: int
    length: int
    occurrences: int


@dataclass(frozen=True)
class SuffixArray:
    """The suffixes of all texts, sorted by text and then by their words.

    `order` holds the start position of each suffix. `shared` is the longest common prefix (LCP) array: `shared[i]` is
    the LCP length of the suffixes `order[i - 1]` and `order[i]`, with a 0 sentinel at each end.
    """

    words: TokenizedBatch
    order: np.ndarray
    shared: np.ndarray

    def maximal_repeats(self, min_length: int) -> Iterator[MaximalRepeat]:
        """Yield a repeat for each LCP interval of at least `min_length` whose suffixes do not all follow the same word."""
        text_indices = offsets_to_text_indices(self.words.offsets)[self.order]
        prev_word_ids = np.where(
            self.order == self.words.offsets[text_indices],
            -1,
            self.words.ids[self.order - 1],
        )
        change_counts = running_total(np.diff(prev_word_ids) != 0)
        for first, last, length in self._intervals(min_length):
            if change_counts[first] != change_counts[last]:
                yield MaximalRepeat(text_indices[first], length, last - first + 1)

    def repeated_words(self, min_length: int) -> np.ndarray:
        """Return a boolean mask of the words covered by a maximal repeat of at least `min_length` words.

        The innermost LCP interval containing a suffix gives the longest repeat starting there, so the enclosing
        intervals add no coverage.
        """
        max_lcp = np.zeros(len(self.order), np.int64)
        max_lcp[self.order] = np.maximum(self.shared[:-1], self.shared[1:])
        positions = np.arange(len(max_lcp))
        return (
            np.maximum.accumulate(
                np.where(max_lcp >= min_length, positions + max_lcp, 0)
            )
            > positions
        )

    def _intervals(self, min_length: int) -> Iterator[tuple[int, int, int]]:
        """Yield each LCP interval of at least `min_length` as its first and last index in `order` and its LCP length."""
        lcp = np.where(self.shared >= min_length, self.shared, 0)
        change_points = np.flatnonzero(np.diff(lcp)) + 1
        stack = [(0, 0)]
        for index, current_lcp in zip(
            change_points.tolist(), lcp[change_points].tolist(), strict=True
        ):
            first = index - 1
            while stack[-1][1] > current_lcp:
                first, length = stack.pop()
                yield first, index - 1, length
            if stack[-1][1] < current_lcp:
                stack.append((first, current_lcp))


def build_suffix_array(words: TokenizedBatch) -> SuffixArray:
    """Build a suffix array by prefix doubling: each pass sorts the still-tied suffixes by twice as many words."""
    num_words = len(words.ids)
    text_indices = offsets_to_text_indices(words.offsets)
    text_ends = words.offsets[1:][text_indices]
    order = np.arange(num_words)
    tied = np.arange(num_words)
    sort_keys = text_indices * len(words.distinct) + words.ids
    # ranks[p][i] is the rank of the 2**p words starting at position i. The extra last entry is an end-of-text sentinel.
    ranks: list[np.ndarray] = []
    while len(tied):
        sort_indices = np.argsort(sort_keys)
        order[tied] = order[tied][sort_indices]
        is_group_start = np.diff(sort_keys[sort_indices], prepend=-1) != 0
        rank = ranks[-1].copy() if ranks else np.full(num_words + 1, -1, np.int32)
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        next_positions = _advance_positions(suffixes, 1 << len(ranks), text_ends)
        sort_keys = (
            rank[suffixes].astype(np.int64) * (num_words + 1) + rank[next_positions] + 1
        )
        ranks.append(rank)
    return SuffixArray(words, order, _compute_lcp_array(order, ranks, text_ends))


def _compute_lcp_array(
    order: np.ndarray, ranks: list[np.ndarray], text_ends: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths in descending powers of two, checking only adjacent suffixes that share that many words."""
    lcp = np.zeros(len(order) + 1, np.int64)
    indices, indices_by_power = np.arange(1, len(order)), []
    for rank in ranks:
        indices = indices[rank[order[indices - 1]] == rank[order[indices]]]
        indices_by_power.append(indices.astype(np.int32))
    for power, indices in reversed(list(enumerate(indices_by_power))):
        left, right = (
            _advance_positions(order[idx], lcp[indices], text_ends)
            for idx in (indices - 1, indices)
        )
        lcp[indices[ranks[power][left] == ranks[power][right]]] += 1 << power
    return lcp


def _advance_positions(
    positions: np.ndarray, steps: np.ndarray | int, text_ends: np.ndarray
) -> np.ndarray:
    """Advance positions by `steps`, returning -1 for any that would pass the end of their text."""
    advanced = positions + steps
    return np.where(advanced < text_ends[positions], advanced, -1)
