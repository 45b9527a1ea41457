"""The two per-document steps of passage search: planning which excerpts to fetch, and aligning them.

Positions are zero-based word offsets and ends are exclusive. Words are compared by hash.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np

from lendrank.errors import SettingsError
from lendrank.llm.chaining import (
    EPSILON,
    Alignment,
    Anchor,
    align_chain,
    chain_anchors,
    fill_missing_anchors,
)
from lendrank.llm.words import window_hashes

_MAX_SEED_WORDS = 8


@dataclass(frozen=True)
class PassageConfig:
    """Settings for passage matching: at least `min_words` words, and at most `edit_rate` edits per word against the source.

    A passage starts and ends with unedited words, and at most half of the words beyond its outermost seeds are edited.

    A seed is `seed_words` long, and one is selected per `seed_window` positions. By default every position has a
    seed, short enough that the allowed edits cannot break them all: 10 edits in 50 words leave 7 seeds of 4 words.
    Longer or sparser seeds are cheaper, but only guarantee finding exact repeats. A chain skips at most `max_gap`
    words between two seeds, and an alignment extends at most `reach` words beyond the outermost ones.
    """

    min_words: int = 50
    edit_rate: float = 0.2
    seed_words: int | None = None
    seed_window: int = 1
    max_gap: int = 100

    def __post_init__(self) -> None:
        if self.seed_words is None:
            valid_sizes = [
                size
                for size in range(1, _MAX_SEED_WORDS + 1)
                if self._intact_runs(size) > 0
            ]
            object.__setattr__(self, "seed_words", max(valid_sizes, default=1))
        if self.seed_words + self.seed_window - 1 > self.min_words:
            raise SettingsError(
                "A passage of min_words must span a whole window of seeds."
            )

    @property
    def fewest_seeds(self) -> int:
        """Minimum number of seeds that a detectable passage shares with its source."""
        return (
            max(self._intact_runs(self.seed_words), 1) if self.seed_window == 1 else 1
        )

    @property
    def reach(self) -> int:
        """Number of words needed on each side of a seed to cover any passage too short to be split in two."""
        return ceil(2 * self.min_words * (1 + self.edit_rate))

    @property
    def context_words(self) -> int:
        """Length of a seed plus `reach` words of context on each side."""
        return 2 * self.reach + self.seed_words

    def _intact_runs(self, ngram_size: int) -> int:
        """Return a lower bound on a passage's unedited n-grams, given that each edit breaks at most `ngram_size`."""
        return (
            ceil(self.min_words * (1 - ngram_size * self.edit_rate) - EPSILON)
            - ngram_size
            + 1
        )


class SharedSeed(NamedTuple):
    """A document's seed and its matched occurrence. `crowded` marks a high-frequency seed (three or more occurrences)."""

    position: int
    source: int
    source_position: int
    crowded: bool


class ExcerptRequest(NamedTuple):
    """A request for a word range of document `holder`, with a chain's anchor positions relative to that range.

    Both sides of a chain have the same `part`. A high-frequency span has its own `part` and no anchors.
    """

    holder: int
    part: int
    start: int
    end: int
    anchors: list[int]


class Excerpt(NamedTuple):
    """The words fetched for an `ExcerptRequest`."""

    holder: int
    start: int
    anchors: np.ndarray
    words: np.ndarray


class Passage(NamedTuple):
    """A span that matches a span of an earlier document, with `n_edits` insertions, deletions and substitutions."""

    start: int
    end: int
    source_doc_id: int
    source_start: int
    source_end: int
    n_edits: int


class WordWindow(NamedTuple):
    """The hash of the `min_words` words starting at `position`, and whether a passage already covers them."""

    hash: int
    position: int
    covered: bool


def plan_requests(
    doc_id: int, seeds: Sequence[SharedSeed], rules: PassageConfig
) -> Iterator[ExcerptRequest]:
    """Chain a document's seeds, sorted by position, and request excerpts for the chains and high-frequency spans."""
    seed_counts = Counter((seed.source, seed.source_position) for seed in seeds)
    chains = [
        (source, chain)
        for source, anchors in _group_anchors_by_source(doc_id, seeds).items()
        if len(anchors) >= rules.fewest_seeds
        for chain in chain_anchors(
            _drop_close_repeats(anchors, rules.max_gap), rules.max_gap
        )
        if sum(seed_counts[source, source_position] for _, source_position in chain)
        >= rules.fewest_seeds
    ]
    yield from _build_chain_requests(doc_id, chains, rules)

    frequent_spans = _find_high_frequency_spans(
        [seed.position for seed in seeds if seed.crowded], rules
    )
    for part, (start, end) in enumerate(frequent_spans, len(chains)):
        yield ExcerptRequest(doc_id, part, start, end, [])


def plan_partner_requests(
    doc_id: int, seeds: Sequence[SharedSeed], rules: PassageConfig
) -> Iterator[ExcerptRequest]:
    """Plan chain requests for seeds whose sources are known to yield a passage, so a single anchor is enough."""
    # A seed can match several positions in one source. Sorting those in descending order keeps them in separate chains.
    sorted_seeds = sorted(
        seeds, key=lambda seed: (seed.position, -seed.source_position)
    )
    by_source = _group_anchors_by_source(doc_id, sorted_seeds).items()
    chains = [
        (source, chain)
        for source, anchors in by_source
        for chain in chain_anchors(anchors, rules.max_gap)
    ]
    return _build_chain_requests(doc_id, chains, rules)


def compare_excerpts(
    doc_id: int, excerpts: Sequence[Excerpt], rules: PassageConfig
) -> tuple[list[Passage], list[WordWindow]]:
    """Return a document's aligned passages and the windows of its high-frequency spans that still need comparing.

    `excerpts` must hold the results of all the document's requests, ordered by `part`.
    """
    targets = [
        excerpt
        for excerpt in excerpts
        if excerpt.holder == doc_id and len(excerpt.anchors)
    ]
    sources = [excerpt for excerpt in excerpts if excerpt.holder != doc_id]
    frequent_spans = [excerpt for excerpt in excerpts if not len(excerpt.anchors)]
    aligned = [
        passage
        for pair in zip(targets, sources, strict=True)
        for passage in _align_excerpts(*pair, rules)
    ]
    passages = drop_nested_passages(aligned)
    return passages, (
        list(
            _find_unresolved_windows(frequent_spans, sources, passages, rules.min_words)
        )
        if frequent_spans
        else []
    )


def align_words(
    words: list[int], source: list[int], chain: list[Anchor], rules: PassageConfig
) -> Iterator[Alignment]:
    """Yield the alignments along `chain`, then along any other chains built from all seeds the two sequences share."""
    yield from align_chain(words, source, chain, rules.edit_rate, rules.min_words)
    if (
        anchors := fill_missing_anchors(words, source, chain, rules.seed_words)
    ) != chain:
        for other_chain in chain_anchors(anchors, rules.max_gap):
            if other_chain != chain and len(other_chain) >= rules.fewest_seeds:
                yield from align_chain(
                    words, source, other_chain, rules.edit_rate, rules.min_words
                )


def drop_nested_passages(passages: list[Passage]) -> list[Passage]:
    """Drop passages that are fully contained in another passage."""
    outermost: list[Passage] = []
    for passage in sorted(
        passages, key=lambda passage: (passage.start, -passage.end, passage)
    ):
        if not outermost or passage.end > outermost[-1].end:
            outermost.append(passage)
    return outermost


def _group_anchors_by_source(
    doc_id: int, seeds: Sequence[SharedSeed]
) -> dict[int, list[Anchor]]:
    anchors: dict[int, list[Anchor]] = defaultdict(list)
    for seed in seeds:
        if seed.source != doc_id:
            anchors[seed.source].append((seed.position, seed.source_position))
    return anchors


def _build_chain_requests(
    doc_id: int, chains: list[tuple[int, list[Anchor]]], rules: PassageConfig
) -> Iterator[ExcerptRequest]:
    for part, (source, chain) in enumerate(chains):
        target_positions, source_positions = zip(*chain, strict=True)
        for excerpt_doc_id, positions in (
            (doc_id, target_positions),
            (source, source_positions),
        ):
            start, end = (
                max(0, positions[0] - rules.reach),
                positions[-1] + rules.seed_words + rules.reach,
            )
            yield ExcerptRequest(
                excerpt_doc_id,
                part,
                start,
                end,
                [position - start for position in positions],
            )


def _drop_close_repeats(anchors: list[Anchor], max_gap: int) -> list[Anchor]:
    """Drop nearby repeats of a seed, which cannot share a chain. They are high-frequency, so window matching covers them."""
    filtered, last_seen = [], {}
    for position, source_position in anchors:
        if position - last_seen.get(source_position, -np.inf) > max_gap:
            filtered.append((position, source_position))
        last_seen[source_position] = position
    return filtered


def _find_high_frequency_spans(
    positions: list[int], rules: PassageConfig
) -> Iterator[tuple[int, int]]:
    """Yield the spans of at least `min_words` in which every seed window contains a high-frequency seed."""
    split_points = [
        i
        for i, pair in enumerate(pairwise(positions), 1)
        if pair[1] - pair[0] > rules.seed_window
    ]
    for run_start, run_end in pairwise(
        [0, *split_points, len(positions)] if positions else []
    ):
        start = max(0, positions[run_start] - rules.seed_window + 1)
        end = positions[run_end - 1] + rules.seed_window - 1 + rules.seed_words
        if end - start >= rules.min_words:
            yield start, end


def _align_excerpts(
    target: Excerpt, source: Excerpt, rules: PassageConfig
) -> Iterator[Passage]:
    chain = list(zip(target.anchors.tolist(), source.anchors.tolist(), strict=True))
    for alignment in align_words(
        target.words.tolist(), source.words.tolist(), chain, rules
    ):
        yield Passage(
            start=target.start + alignment.start,
            end=target.start + alignment.end,
            source_doc_id=source.holder,
            source_start=source.start + alignment.source_start,
            source_end=source.start + alignment.source_end,
            n_edits=alignment.edits,
        )


def _find_unresolved_windows(
    spans: list[Excerpt],
    sources: list[Excerpt],
    passages: list[Passage],
    window_size: int,
) -> Iterator[WordWindow]:
    """Yield the windows of `spans`, except those that are both covered by a passage and known to occur earlier."""
    source_hashes = set().union(
        *(
            window_hashes(source.words, window_size).view(np.int64).tolist()
            for source in sources
        )
    )
    for span in spans:
        hashes = window_hashes(span.words, window_size).view(np.int64)
        covered = np.zeros(len(hashes), bool)
        for passage in passages:
            covered[
                max(0, passage.start - span.start) : max(
                    0, passage.end - window_size + 1 - span.start
                )
            ] = True
        for position, (window_hash, is_covered) in enumerate(
            zip(hashes.tolist(), covered.tolist()), span.start
        ):
            if not (is_covered and window_hash in source_hashes):
                yield WordWindow(window_hash, position, is_covered)
