"""Find an alternative source for seeds whose first occurrence produced no passage.

Each such *uncovered* seed is a query, and every earlier occurrence is a candidate source. Occurrences are compared by
their *contexts*: the seed plus `rules.reach` words on each side, as 16-bit hashes, zero-padded past the ends of the
text. Lower bounds on the edit distance prune whole blocks of candidates first, then individual pairs. The remaining
candidates are aligned until one produces a passage.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from lendrank.llm.chaining import EPSILON
from lendrank.llm.excerpts import PassageConfig, align_words
from lendrank.llm.words import running_total

_SOURCES_PER_BLOCK = 256
_PAIRS_PER_BATCH = 4096
_PAIRS_PER_CACHE_BLOCK = 1024
_INFINITE_DISTANCE = 10_000


def find_uncovered_seeds(
    positions: np.ndarray, passages: Sequence[Sequence[int]], rules: PassageConfig
) -> np.ndarray:
    """Return the positions of seeds that could be part of a passage but are not covered by any.

    `positions` lists the seeds that also occur in earlier documents.
    """
    # One edit breaks at most `seed_words` seeds, so the gaps between positions give a lower bound on the edit count.
    gap_edits = -(-(np.diff(positions) - 1) // rules.seed_words)
    edit_budgets = rules.edit_rate * positions - running_total(gap_edits)
    min_budgets = edit_budgets - rules.edit_rate * rules.seed_words - EPSILON
    seed_idx = np.arange(len(positions))
    end_idx = len(positions) - np.searchsorted(
        np.maximum.accumulate(edit_budgets[::-1]), min_budgets
    )
    is_uncovered = (
        np.maximum.accumulate(
            np.where(end_idx - seed_idx >= rules.fewest_seeds, end_idx, 0)
        )
        > seed_idx
    )
    for start, end in passages:
        is_uncovered[
            slice(*np.searchsorted(positions, [start, end - rules.seed_words + 1]))
        ] = False
    return positions[is_uncovered]


def find_candidate_groups(
    contexts: np.ndarray,
    is_continuation: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    rules: PassageConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of queries with their candidate sources.

    Continuation seeds with the most common preceding word are grouped only with sources preceded by a different word.
    Within boilerplate text, `select_best_sources` would otherwise discard nearly every generated pair.
    """
    prev_words = contexts[:, rules.reach - 1]
    if len(continuations := queries[is_continuation[queries]]):
        words, counts = np.unique(prev_words[continuations], return_counts=True)
        most_common_word = words[counts.argmax()]
        has_common_prefix = is_continuation[queries] & (
            prev_words[queries] == most_common_word
        )
        yield queries[has_common_prefix], sources[
            prev_words[sources] != most_common_word
        ]
        queries = queries[~has_common_prefix]
    if len(queries):
        yield queries, sources


def generate_candidate_pairs(
    contexts: np.ndarray,
    ids: np.ndarray,
    queries: np.ndarray,
    sources: np.ndarray,
    rules: PassageConfig,
) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of query and earlier-source row indices, pruning source blocks with the n-gram filter."""
    for block_start in range(0, len(sources), _SOURCES_PER_BLOCK):
        block = sources[block_start : block_start + _SOURCES_PER_BLOCK]
        remaining = queries[ids[queries] > ids[block[0]]]
        for ngram_size in (1, 2) if len(block) < _SOURCES_PER_BLOCK else (2, 1):
            if len(remaining):
                n_earlier = np.searchsorted(ids[block], ids[remaining])
                remaining = remaining[
                    _passes_ngram_filter(
                        contexts[remaining],
                        contexts[block],
                        n_earlier,
                        ngram_size,
                        rules,
                    )
                ]
        if len(remaining):
            query_idx, source_idx = np.nonzero(ids[remaining, None] > ids[block])
            yield np.stack([remaining[query_idx], block[source_idx]])


def select_best_sources(
    contexts: np.ndarray,
    is_continuation: np.ndarray,
    candidates: Iterator[np.ndarray],
    rules: PassageConfig,
) -> dict[int, int]:
    """Map each uncovered seed to the source that produces a passage and has the longest exact match from the seed on.

    That source also covers the seeds that follow, so a seed that continues an uncovered seed (`is_continuation`) skips
    sources with the same preceding word.
    """
    context_size = rules.reach
    best_sources = {}
    best_lengths = np.zeros(len(contexts), int)
    prev_words = contexts[:, context_size - 1]
    filtered_pairs = (
        pairs[
            :,
            ~is_continuation[pairs[0]] | (prev_words[pairs[0]] != prev_words[pairs[1]]),
        ]
        for pairs in candidates
    )
    for pairs in _batch_candidates(filtered_pairs):
        query_words, source_words = contexts[pairs, context_size:]
        match_lengths = np.logical_and.accumulate(
            (query_words == source_words) & (query_words != 0), axis=1
        ).sum(axis=1)
        remaining = np.flatnonzero(match_lengths > best_lengths[pairs[0]])
        for passes_filter in (_passes_word_filter, _passes_edit_distance_filter):
            if len(remaining):
                chunks = np.split(
                    remaining,
                    range(
                        _PAIRS_PER_CACHE_BLOCK, len(remaining), _PAIRS_PER_CACHE_BLOCK
                    ),
                )
                remaining = np.concatenate(
                    [
                        chunk[passes_filter(*contexts[pairs[:, chunk]], rules)]
                        for chunk in chunks
                    ]
                )
        for pair_idx in remaining[np.argsort(-match_lengths[remaining], kind="stable")]:
            query, source = pairs[:, pair_idx].tolist()
            if match_lengths[pair_idx] > best_lengths[query] and _has_seed_alignment(
                contexts[query], contexts[source], rules
            ):
                best_sources[query], best_lengths[query] = (
                    source,
                    match_lengths[pair_idx],
                )
    return best_sources


def _batch_candidates(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = np.empty((2, 0), int)
    for pairs in candidates:
        buffer = np.hstack([buffer, pairs])
        while buffer.shape[1] >= _PAIRS_PER_BATCH:
            yield buffer[:, :_PAIRS_PER_BATCH]
            buffer = buffer[:, _PAIRS_PER_BATCH:]
    if buffer.size:
        yield buffer


def _split_contexts_at_seed(contexts: np.ndarray, context_size: int) -> np.ndarray:
    """Return the left and right side of each context, both ordered outward from the seed."""
    return np.stack([contexts[:, context_size - 1 :: -1], contexts[:, -context_size:]])


def _passes_ngram_filter(
    own: np.ndarray,
    sources: np.ndarray,
    n_earlier: np.ndarray,
    ngram_size: int,
    rules: PassageConfig,
) -> np.ndarray:
    """Filter the query contexts in `own` against a block of sources, using an n-gram lower bound on edit distance.

    Each unigram or bigram missing from all earlier sources requires an edit, and one edit accounts for up to
    `ngram_size` of them.
    """
    hash_bits = (8 * sources.size).bit_length()

    def hash_ngrams(contexts: np.ndarray) -> np.ndarray:
        ngrams = (
            contexts.astype(np.uint32)
            if ngram_size == 1
            else contexts[:, :-1].astype(np.uint32) << 16 | contexts[:, 1:]
        )
        return ngrams * np.uint32(0x9E3779B1) >> (32 - hash_bits)

    first_source_by_bucket = np.full(1 << hash_bits, len(sources), np.int16)
    buckets = hash_ngrams(sources)
    np.minimum.at(
        first_source_by_bucket,
        buckets.ravel(),
        np.arange(len(sources), dtype=np.int16).repeat(buckets.shape[1]),
    )
    is_unmatched = (
        first_source_by_bucket.take(hash_ngrams(own))
        >= n_earlier.astype(np.int16)[:, None]
    )
    edits = (
        _split_contexts_at_seed(is_unmatched, rules.reach).cumsum(
            axis=2, dtype=np.int16
        )
        + (ngram_size - 1)
    ) // ngram_size
    return _has_valid_span(own, edits, rules)


def _build_banded_contexts(
    own: np.ndarray, sources: np.ndarray, rules: PassageConfig
) -> tuple[np.ndarray, np.ndarray, int]:
    """Arrange each side of each context as a column, padding the sources by the maximum shift that edits can cause."""
    context_size = rules.reach
    band = int(rules.edit_rate * rules.reach)
    query_words, source_words = (
        _split_contexts_at_seed(contexts, context_size)
        .reshape(-1, context_size)
        .T.copy()
        for contexts in (own, sources)
    )
    return query_words, np.pad(source_words, ((band, band), (0, 0))), band


def _passes_word_filter(
    own: np.ndarray, sources: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Filter pairs by a word-level lower bound: each word with no match on any band diagonal requires an edit."""
    query_words, source_words, band = _build_banded_contexts(own, sources, rules)
    is_unmatched = np.ones(query_words.shape, bool)
    for shift in range(2 * band + 1):
        is_unmatched &= source_words[shift : shift + rules.reach] != query_words
    edits = is_unmatched.cumsum(axis=0, dtype=np.int16) + is_unmatched * np.int16(
        _INFINITE_DISTANCE
    )
    return _has_valid_span(own, edits.T.reshape(2, -1, rules.reach), rules)


def _passes_edit_distance_filter(
    own: np.ndarray, sources: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Filter pairs by the banded edit distance up to each matching word. Stricter than `_passes_word_filter`."""
    query_words, source_words, band = _build_banded_contexts(own, sources, rules)
    costs = np.abs(np.arange(-band, band + 1, dtype=np.int16))[:, None].repeat(
        query_words.shape[1], axis=1
    )
    edits = np.empty(query_words.shape, np.int16)
    for position, word in enumerate(query_words):
        is_mismatch = source_words[position : position + len(costs)] != word
        edits[position] = (costs + is_mismatch * np.int16(_INFINITE_DISTANCE)).min(
            axis=0
        )
        deletion_costs = costs[1:] + 1
        costs += is_mismatch
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for step in (1 << power for power in range((2 * band).bit_length())):
            np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
    return _has_valid_span(own, edits.T.reshape(2, -1, rules.reach), rules)


def _has_valid_span(
    own: np.ndarray, edits: np.ndarray, rules: PassageConfig
) -> np.ndarray:
    """Check whether a span around each seed satisfies `min_words` and `edit_rate`, given cumulative edits per word."""
    allowed_edits = np.float32(rules.edit_rate) * np.arange(
        1, rules.reach + 1, dtype=np.float32
    )
    edit_budgets = np.zeros((2, len(own), rules.reach + 1), np.float32)
    edit_budgets[..., 1:] = np.where(
        _split_contexts_at_seed(own, rules.reach) == 0,
        -_INFINITE_DISTANCE,
        allowed_edits - edits,
    )
    min_extension = rules.min_words - rules.seed_words
    edit_budgets[..., min_extension] = edit_budgets[..., min_extension:].max(axis=2)
    left_budgets, right_budgets = np.maximum.accumulate(
        edit_budgets[..., min_extension::-1], axis=2
    )
    return (
        (left_budgets + right_budgets[:, ::-1]).max(axis=1)
        + rules.edit_rate * rules.seed_words
    ).round(3) >= 0


def _has_seed_alignment(
    own: np.ndarray, source: np.ndarray, rules: PassageConfig
) -> bool:
    query_pos, source_pos = (
        int(np.count_nonzero(context[: rules.reach])) for context in (own, source)
    )
    alignments = align_words(
        own[own != 0].tolist(),
        source[source != 0].tolist(),
        [(query_pos, source_pos)],
        rules,
    )
    return any(
        alignment.start <= query_pos and query_pos + rules.seed_words <= alignment.end
        for alignment in alignments
    )
