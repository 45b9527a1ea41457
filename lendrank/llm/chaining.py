"""Seed-chain-align primitives for fuzzy matching between two word sequences.

An *anchor* is a pair of positions at which the two sequences share a seed.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise, product
from typing import NamedTuple

import numpy as np

from lendrank.llm.words import offsets_to_text_indices

Anchor = tuple[int, int]

# X-drop thresholds: the number of edits above the allowed rate that stops an extension or prevents merging two matches.
_EXTENSION_X_DROP = 3
_GAP_X_DROP = 16
# Maximum edits per word beyond the outermost seeds. A higher rate would pad a short repeat with unrelated words.
_MAX_END_EDIT_RATE = 0.5
EPSILON = 1e-9


class Alignment(NamedTuple):
    """A match between `words[start:end]` and a source span, with `edits` insertions, deletions and substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class FenwickMax:
    """Fenwick tree for prefix-maximum queries over (score, item) entries. Updates and queries take O(log n)."""

    def __init__(self, size: int):
        self.tree = [(-np.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Store `entry` at `index`, unless a larger entry is already there."""
        node = index + 1
        while node < len(self.tree) and self.tree[node] < entry:
            self.tree[node] = entry
            node += node & -node

    def best_before(self, index: int) -> tuple[float, int]:
        """Return the largest entry stored before `index`."""
        best = self.tree[0]
        while index:
            best = max(best, self.tree[index])
            index &= index - 1
        return best


def winnow(hashes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Return the seed positions: the minima of every `window` consecutive hashes within each text.

    Selection depends only on content, so texts that share a span select the same seeds inside it. When a seed
    repeats consecutively, only its first and last occurrence in each block of `window` positions are kept.
    """
    text_indices = offsets_to_text_indices(offsets)
    num_windows = max(len(hashes) - window + 1, 0)
    window_min = hashes[:num_windows].copy()
    for shift in range(1, window):
        np.minimum(window_min, hashes[shift : shift + num_windows], out=window_min)
    in_one_text = text_indices[:num_windows] == text_indices[window - 1 :]
    is_seed = np.zeros(len(hashes), bool)
    for shift in range(window):
        is_seed[shift : shift + num_windows] |= in_one_text & (
            hashes[shift : shift + num_windows] == window_min
        )

    seeds = np.flatnonzero(is_seed)
    block_starts = seeds - (seeds - offsets[text_indices[seeds]]) % window
    is_repeat = (np.diff(hashes[seeds]) == 0) & (np.diff(block_starts) == 0)
    return np.delete(seeds, np.flatnonzero(is_repeat[:-1] & is_repeat[1:]) + 1)


def chain_anchors(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Split anchors, sorted by their distinct first positions, into colinear chains.

    Each anchor scores 1, and skipping `max_gap` words in both sequences costs 1. The gap penalty is a difference of
    per-anchor terms, so the best predecessor is a prefix maximum over source positions. Chains are yielded best first,
    and every anchor is assigned to one.
    """
    # Fast path for a plain copy: each anchor closely follows the previous one and raises the score, so one chain is optimal.
    if anchors and all(
        0 < b[0] - a[0] < max_gap and 0 < b[1] - a[1] < max_gap
        for a, b in pairwise(anchors)
    ):
        yield list(anchors)
        return

    source_positions = sorted({source_position for _, source_position in anchors})
    tree = FenwickMax(len(source_positions))
    scores = []
    predecessors = []
    for index, (position, source_position) in enumerate(anchors):
        rank = bisect_left(source_positions, source_position)
        gap_term = (position + source_position) / (2 * max_gap)
        best_score, predecessor = tree.best_before(rank)
        scores.append(1 + max(best_score - gap_term, 0))
        predecessors.append(predecessor if best_score > gap_term else -1)
        tree.offer(rank, (scores[-1] + gap_term, index))

    unassigned = set(range(len(anchors)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain: list[Anchor] = []
        while index in unassigned and not (
            chain and _anchor_distance(anchors[index], chain[-1]) > max_gap
        ):
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def fill_missing_anchors(
    words: list[int], source: list[int], chain: Sequence[Anchor], ngram_size: int
) -> list[Anchor]:
    """Return the chain plus an anchor for every other shared n-gram, as close to the chain's diagonal as possible."""
    known_anchors = dict(chain)
    ngram_index: dict[tuple, list[int]] = {}
    for source_position, ngram in enumerate(
        zip(*(source[offset:] for offset in range(ngram_size)))
    ):
        ngram_index.setdefault(ngram, []).append(source_position)
    anchors, diagonal = [], chain[0][1] - chain[0][0]
    for position, ngram in enumerate(
        zip(*(words[offset:] for offset in range(ngram_size)))
    ):
        if position in known_anchors:
            diagonal = known_anchors[position] - position
            anchors.append((position, known_anchors[position]))
        elif hits := ngram_index.get(ngram):
            i = bisect_left(hits, position + diagonal)
            _, nearest = min(
                (abs(hit - position - diagonal), hit)
                for hit in hits[max(i - 1, 0) : i + 1]
            )
            anchors.append((position, nearest))
    return anchors


def align_chain(
    words: list[int],
    source: list[int],
    chain: Sequence[Anchor],
    edit_rate: float,
    min_words: int,
) -> list[Alignment]:
    """Return the alignments along a chain that have at least `min_words` and stay within `edit_rate`. They may be nested.

    Each anchor is extended to a maximal exact match, and the gaps between matches are aligned. The rate applies to the
    whole alignment, regardless of where its edits fall. A long run of edits is bridged only between segments that are
    too short on their own. The outer ends are extended to maximize the score, or as needed to reach `min_words`.
    """
    exact_matches = _find_exact_matches(words, source, chain)
    matches = _trim_overlaps(exact_matches)
    gaps = [
        (words[a.end : b.start], source[a.source_end : b.source_start])
        for a, b in pairwise(matches)
    ]
    gap_costs = [edit_distance(*gap) for gap in gaps]
    cumulative_edits = [0, *accumulate(gap_costs)]

    def align_segment(start: int, end: int) -> list[Alignment]:
        cores = _merge_matches(
            matches[start:end], cumulative_edits[start:end], edit_rate
        )
        return [
            extended
            for core in cores
            if (
                extended := _extend_alignment(words, source, core, edit_rate, min_words)
            )
        ]

    split_points = [
        i + 1
        for i, cost in enumerate(gap_costs)
        if cost > edit_rate * len(gaps[i][0]) + _GAP_X_DROP
    ]
    segments = {
        bounds: align_segment(*bounds)
        for bounds in pairwise([0, *split_points, len(matches)])
    }
    results = [
        alignment for alignments in segments.values() for alignment in alignments
    ]
    for is_short, group in groupby(segments, key=lambda bounds: not segments[bounds]):
        if is_short and len(short_segments := list(group)) > 1:
            results += align_segment(short_segments[0][0], short_segments[-1][1])
    return results + [
        match for match in exact_matches if match.end - match.start >= min_words
    ]


def edit_distance(first: list[int], second: list[int]) -> int:
    """Return the Levenshtein distance between two sequences."""
    wavefront = {0: _find_next_mismatch(first, second, 0, 0)}
    edits = 0
    while wavefront.get(len(second) - len(first)) != len(first):
        wavefront = _advance_wavefront(first, second, wavefront)
        edits = edits + 1
    return edits


def _anchor_distance(earlier: Anchor, later: Anchor) -> int:
    return max(later[0] - earlier[0], later[1] - earlier[1])


def _find_exact_matches(
    words: list[int], source: list[int], chain: Sequence[Anchor]
) -> list[Alignment]:
    matches, end_by_diagonal = [], {}
    for position, source_position in chain:
        start = position
        diagonal = source_position - position
        if position >= end_by_diagonal.get(diagonal, 0):
            while (
                min(start, start + diagonal) > 0
                and words[start - 1] == source[start + diagonal - 1]
            ):
                start -= 1
            end = end_by_diagonal[diagonal] = _find_next_mismatch(
                words, source, position, diagonal
            )
            matches.append(Alignment(start, end, start + diagonal, end + diagonal, 0))
    return sorted(matches)


def _trim_overlaps(matches: list[Alignment]) -> list[Alignment]:
    """Trim each match so that it starts after the previous match in both sequences."""
    trimmed = matches[:1]
    for start, end, source_start, source_end, _ in matches[1:]:
        overlap = max(0, trimmed[-1].end - start, trimmed[-1].source_end - source_start)
        if start + overlap < end:
            trimmed.append(
                Alignment(start + overlap, end, source_start + overlap, source_end, 0)
            )
    return trimmed


def _merge_matches(
    matches: list[Alignment], cumulative_edits: list[int], edit_rate: float
) -> Iterator[Alignment]:
    """Yield the maximal runs of matches that stay within `edit_rate`, given the cumulative edits up to each match."""
    scores = [
        edit_rate * match.end - edits
        for match, edits in zip(matches, cumulative_edits, strict=True)
    ]
    suffix_max = list(accumulate(reversed(scores), max))
    last_merged = -1
    for first, match in enumerate(matches):
        last = (
            len(matches)
            - 1
            - bisect_left(
                suffix_max, edit_rate * match.start - cumulative_edits[first] - EPSILON
            )
        )
        if last > last_merged:
            last_merged, edits = last, cumulative_edits[last] - cumulative_edits[first]
            yield Alignment(
                match.start,
                matches[last].end,
                match.source_start,
                matches[last].source_end,
                edits,
            )


def _extend_alignment(
    words: list[int],
    source: list[int],
    core: Alignment,
    edit_rate: float,
    min_words: int,
) -> Alignment | None:
    """Extend both ends of `core`. Return None if it cannot reach `min_words` within `edit_rate`."""
    before = words[: core.start][::-1], source[: core.source_start][::-1]
    after = words[core.end :], source[core.source_end :]

    def extend(left: tuple[int, int, int], right: tuple[int, int, int]) -> Alignment:
        source_span = core.source_start - left[1], core.source_end + right[1]
        return Alignment(
            core.start - left[0],
            core.end + right[0],
            *source_span,
            core.edits + left[2] + right[2],
        )

    def is_valid(match: Alignment) -> bool:
        return (
            match.end - match.start >= min_words
            and match.edits <= edit_rate * (match.end - match.start) + EPSILON
        )

    if is_valid(
        best_scoring := extend(
            _extend_x_drop(*before, edit_rate), _extend_x_drop(*after, edit_rate)
        )
    ):
        return best_scoring
    edit_budget = int(edit_rate * min_words + EPSILON) + 1 - core.edits
    candidates = (
        extend(*ends)
        for ends in product(
            _candidate_extensions(*before, edit_budget),
            _candidate_extensions(*after, edit_budget),
        )
    )
    return min(
        filter(is_valid, candidates),
        key=lambda match: (match.edits, match.start - match.end),
        default=None,
    )


def _candidate_extensions(
    first: list[int], second: list[int], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """For each edit count, yield the longest prefixes that end in the same word and stay within `_MAX_END_EDIT_RATE`."""
    wavefront = {0: _find_next_mismatch(first, second, 0, 0)}
    yield wavefront[0], wavefront[0], 0
    for edits in range(1, max_edits + 1):
        wavefront = _advance_wavefront(first, second, wavefront)
        ends = [
            (i, i + diagonal)
            for diagonal, i in wavefront.items()
            if edits <= _MAX_END_EDIT_RATE * i
        ]
        if ends := [(i, j) for i, j in ends if first[i - 1] == second[j - 1]]:
            yield *max(ends), edits


def _extend_x_drop(
    first: list[int], second: list[int], edit_rate: float
) -> tuple[int, int, int]:
    """Return the lengths of the two best-aligning prefixes and their edit count (X-drop; Zhang et al., 2000)."""
    wavefront, edits = {0: _find_next_mismatch(first, second, 0, 0)}, 0
    best, best_score = (0, 0, 0), -1.0
    while wavefront:
        diagonal = max(wavefront, key=wavefront.__getitem__)
        if (score := edit_rate * wavefront[diagonal] - edits) > best_score:
            best = (wavefront[diagonal], wavefront[diagonal] + diagonal, edits)
            best_score = score
        edits += 1
        cutoff = best_score + edits - _EXTENSION_X_DROP
        wavefront = {
            diagonal: i
            for diagonal, i in _advance_wavefront(first, second, wavefront).items()
            if edit_rate * i >= cutoff
        }
    return best


def _advance_wavefront(
    first: list[int], second: list[int], wavefront: dict[int, int]
) -> dict[int, int]:
    """Return the furthest position in `first` reachable on each diagonal with one more edit."""
    next_wavefront = {}
    for diagonal in range(
        max(min(wavefront) - 1, -len(first)), min(max(wavefront) + 1, len(second)) + 1
    ):
        i = max(
            wavefront.get(diagonal, -2) + 1,
            wavefront.get(diagonal + 1, -2) + 1,
            wavefront.get(diagonal - 1, -1),
        )
        if i >= 0:
            next_wavefront[diagonal] = _find_next_mismatch(
                first, second, min(i, len(first), len(second) - diagonal), diagonal
            )
    return next_wavefront


def _find_next_mismatch(
    first: list[int], second: list[int], position: int, diagonal: int
) -> int:
    """Return the first index `i >= position` where `first[i] != second[i + diagonal]` or either sequence ends."""
    end = min(len(first), len(second) - diagonal)
    while position < end and first[position] == second[position + diagonal]:
        position += 1
    return position
