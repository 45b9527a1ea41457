import random
import re
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendrank.llm import partners, queries
from lendrank.llm.chaining import chain_anchors, edit_distance, winnow
from lendrank.llm.corpus import read_table
from lendrank.llm.excerpts import PassageConfig
from lendrank.llm.passages import find_duplicate_passages, remove_passages
from lendrank.llm.seeds import find_shared_seeds
from lendrank.sources.scratch import SHUFFLE_CLEANUP_CONF
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import shuffle_bytes_on_disk, collect_stage_metrics

SEQUENCES = st.lists(st.integers(0, 2), max_size=10)


def assert_complete_and_sound(texts, passages, min_words=50):
    """Assert that every window seen in an earlier document is covered and every passage matches its reported source."""
    tokenized_docs = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    seen = set()
    covered = {
        (row.doc_id, position)
        for row in passages
        for position in range(row.start, row.end)
    }
    for doc_id, tokens in enumerate(tokenized_docs):
        windows = [
            tuple(tokens[start : start + min_words])
            for start in range(len(tokens) - min_words + 1)
        ]
        for start in (start for start, window in enumerate(windows) if window in seen):
            assert covered.issuperset(
                (doc_id, start + offset) for offset in range(min_words)
            )
        seen.update(windows)
    for row in passages:
        tokens = tokenized_docs[row.doc_id][row.start : row.end]
        source_tokens = tokenized_docs[row.source_doc_id][
            row.source_start : row.source_end
        ]
        assert (
            row.source_doc_id < row.doc_id
            and len(tokens) == row.end - row.start >= min_words
        )
        window_texts = (
            " ".join(tokens[i : i + min_words])
            for i in range(len(tokens) - min_words + 1)
        )
        all_windows_in_source = all(
            window_text in " ".join(source_tokens) for window_text in window_texts
        )
        assert (
            all_windows_in_source
            or edit_distance(tokens, source_tokens)
            <= row.n_edits
            <= 0.2 * len(tokens) + 1e-9
        )


@given(SEQUENCES, SEQUENCES)
def test_edit_distance_matches_recursive_definition(left, right):
    @cache
    def levenshtein(i, j):
        if not (i and j):
            return i + j
        return min(
            levenshtein(i - 1, j) + 1,
            levenshtein(i, j - 1) + 1,
            levenshtein(i - 1, j - 1) + (left[i - 1] != right[j - 1]),
        )

    assert edit_distance(left, right) == levenshtein(len(left), len(right))


@settings(deadline=None)
@given(st.dictionaries(st.integers(0, 30), st.integers(0, 30), min_size=1, max_size=8))
def test_first_chain_is_optimal_and_each_anchor_is_in_one_chain(anchor_positions):
    def score(chain):
        is_collinear = all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(chain))
        return (
            len(chain) - (sum(chain[-1]) - sum(chain[0])) / 60 if is_collinear else -1
        )

    anchors = sorted(anchor_positions.items())
    chains = list(chain_anchors(anchors, max_gap=30))
    subsets = (
        subset
        for size in range(len(anchors))
        for subset in combinations(anchors, size + 1)
    )
    assert score(chains[0]) == pytest.approx(max(map(score, subsets)))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_collinear_anchors_are_chained_without_fenwick_tree(monkeypatch):
    monkeypatch.delattr("lendrank.llm.chaining.FenwickMax")
    anchors = [(position, position + 7 + position // 50) for position in range(500)]
    assert list(chain_anchors(anchors, max_gap=30)) == [anchors]


@pytest.mark.parametrize("distinct", [1, 3, 10**9])
def test_winnow_selects_minimum_hash_of_every_window(distinct):
    hashes = np.random.default_rng(0).integers(0, distinct, 500, np.uint64)
    offsets = np.array([0, 0, 5, 203, 500])
    seeds = winnow(hashes, offsets, 16)
    for start in [*range(5, 188), *range(203, 485)]:
        assert (
            hashes[start : start + 16].min()
            in hashes[seeds[(seeds >= start) & (seeds < start + 16)]]
        )
    assert len(seeds) < 80


def test_finds_word_offsets_of_exact_and_near_duplicate_passages(spark):
    passage, too_short = words(120, 1), words(49, 2)
    edited = replace_words(passage, [30, 60])[:90] + ["two", "more"] + passage[90:]
    texts = [
        words(20, 3) + passage + words(10, 4) + too_short,
        words(7, 5) + passage[:50] + words(300, 6),
        words(200, 7) + edited + words(5, 8),
        too_short + words(100, 9),
        passage[60:] + passage[:60],
    ]
    assert sorted(
        find_duplicate_passages(make_documents(spark, map(" ".join, texts))).collect()
    ) == [
        (1, 7, 57, 0, 20, 70, 0),
        (2, 200, 322, 0, 20, 140, 4),
        (4, 0, 60, 0, 80, 140, 0),
        (4, 60, 120, 0, 20, 80, 0),
    ]


def apply_random_edits(passage, edit_rate, rng):
    """Build a synthetic source by substituting, deleting or inserting words, keeping the first two and last two intact."""
    source = [[word] for word in passage]
    for position in rng.sample(
        range(2, len(passage) - 2), int(edit_rate * len(passage))
    ):
        source[position] = rng.choice(
            [[f"new{position}"], [], [passage[position], f"new{position}"]]
        )
    return sum(source, [])


def test_finds_passages_up_to_max_edit_rate(spark):
    rng, pairs = random.Random(0), []
    for length in range(50, 101):
        for edit_rate in (0.05, 0.1, 0.2):
            passage = words(length, len(pairs))
            pairs.append((apply_random_edits(passage, edit_rate, rng), passage))
    for length, step in [(50, 5), (100, 5), (60, 8), (400, 8), (60, 10)]:
        passage = words(length, len(pairs))
        pairs.append((replace_words(passage, range(2, length, step)), passage))
    for length, edit_positions in [
        (50, range(4, 14)),
        (50, range(20, 30)),
        (120, range(48, 72)),
    ]:
        passage = words(length, len(pairs))
        pairs.append((replace_words(passage, edit_positions), passage))
    parts = [part for pair in pairs for part in pair]
    texts = [
        " ".join(words(30, 1000 + n) + part + words(30, 2000 + n))
        for n, part in enumerate(parts)
    ]
    passages = find_duplicate_passages(make_documents(spark, texts)).collect()
    assert {(row.doc_id, row.source_doc_id) for row in passages} == {
        (n + 1, n) for n in range(0, len(parts), 2)
    }
    assert_complete_and_sound(texts, passages)


@pytest.mark.parametrize(("rate", "width"), [(0, 8), (0.1, 8), (0.2, 4), (0.3, 3)])
def test_seed_length_is_derived_from_edit_rate(rate, width):
    assert PassageConfig(edit_rate=rate).seed_words == width


def test_finds_passage_when_all_seeds_first_occur_in_other_documents(spark):
    passage = words(70, 1)
    parts = [
        *(passage[start : start + 40] for start in range(0, 31, 5)),
        passage,
        passage,
    ]
    texts = [
        " ".join(words(30, 10 + n) + part + words(30, 50 + n))
        for n, part in enumerate(parts)
    ]
    assert find_duplicate_passages(make_documents(spark, texts)).collect() == [
        (8, 30, 100, 7, 30, 100, 0)
    ]


def test_finds_edited_passage_when_all_seeds_first_occur_in_other_documents(spark):
    parts, expected = [], []
    cases = [
        (70, [35]),
        (70, [60]),
        (70, range(4, 66, 5)),
        (50, range(12, 49, 4)),
        (600, range(9, 590, 9)),
    ]
    for length, edit_positions in cases:
        passage = words(length, len(parts))
        parts += [
            *(passage[start : start + 40] for start in range(0, length - 39, 5)),
            passage,
            replace_words(passage, edit_positions),
        ]
        expected.append(
            (
                len(parts) - 1,
                30,
                30 + length,
                len(parts) - 2,
                30,
                30 + length,
                len(edit_positions),
            )
        )
    texts = [
        " ".join(words(30, 1000 + n) + part + words(30, 2000 + n))
        for n, part in enumerate(parts)
    ]
    assert (
        sorted(find_duplicate_passages(make_documents(spark, texts)).collect())
        == expected
    )


def test_finds_source_among_many_partial_matches(spark, monkeypatch, tiny_batches):
    monkeypatch.setattr("lendrank.llm.passages._TILE_SIDE", 16)
    passage = words(60, 1)
    fragments = [passage[:30], passage[30:]] * 20
    parts = [
        *fragments,
        passage,
        *fragments,
        *(replace_words(passage, [30], variant) for variant in range(20)),
    ]
    texts = [
        " ".join(words(30, 1000 + n) + part + words(30, 2000 + n))
        for n, part in enumerate(parts)
    ]
    expected = [(doc_id, 30, 90, 40, 30, 90, 1) for doc_id in range(81, 101)]
    assert (
        sorted(find_duplicate_passages(make_documents(spark, texts)).collect())
        == expected
    )


def test_repeated_word_run_aligns_with_full_source_span(spark):
    texts = [" ".join(words(10, n) + ["la"] * 55) for n in range(2)]
    assert find_duplicate_passages(make_documents(spark, texts)).collect() == [
        (1, 10, 65, 0, 10, 65, 0)
    ]


def test_finds_all_exact_duplicates_in_boilerplate_corpus(
    spark, tiny_batches, either_plan
):
    rng = random.Random(0)
    phrases = [
        *(words(rng.randint(2, 14), seed) for seed in range(12)),
        ["la"] * 15,
        ["tick", "tock"] * 9,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(sum(rng.choices(phrases, k=rng.randint(1, 9)), []))
            for _ in range(150)
        ),
    ]
    passages = find_duplicate_passages(
        make_documents(spark, texts),
        PassageConfig(20, seed_words=4, seed_window=6, max_gap=30),
    )
    assert_complete_and_sound(texts, passages.collect(), 20)


def test_each_copy_of_long_document_yields_one_passage(spark):
    passages = find_duplicate_passages(
        make_documents(spark, [random_text(20_000, 1)] * 30)
    )
    assert sorted(passages.collect()) == [
        (doc_id, 0, 20_000, 0, 0, 20_000, 0) for doc_id in range(1, 30)
    ]


def test_unique_seeds_are_not_shuffled_as_rows(spark):
    docs = make_documents(spark, [random_text(2_000, seed) for seed in range(20)])
    stages = collect_stage_metrics(
        spark, lambda: find_duplicate_passages(docs).collect()
    )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 2_000


def test_shuffle_files_of_completed_steps_are_cleaned_up(spark):
    docs = make_documents(spark, [random_text(2_000, seed % 15) for seed in range(20)])
    stages = [
        stage
        for stage in collect_stage_metrics(spark, lambda: find_duplicate_passages(docs))
        if stage.shuffleWriteBytes()
    ]
    assert (
        shuffle_bytes_on_disk(spark, stages)
        < sum(stage.shuffleWriteBytes() for stage in stages) / 50
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None


def test_smaller_waves_reduce_peak_shuffle_without_changing_results(spark, monkeypatch):
    monkeypatch.setattr("lendrank.llm.passages._TILE_SIDE", 8)
    passage = words(60, 1)
    parts = [
        *[passage[:30], passage[30:]] * 20,
        passage,
        *(replace_words(passage, [30], variant) for variant in range(20)),
    ]
    texts = [
        " ".join(words(30, 1000 + n) + part + words(30, 2000 + n))
        for n, part in enumerate(parts)
    ]

    def measure_peak_shuffle_records(wave_bytes):
        monkeypatch.setattr("lendrank.llm.passages._LEAST_WAVE_BYTES", wave_bytes)
        actual = []
        stages = collect_stage_metrics(
            spark,
            lambda: actual.extend(
                find_duplicate_passages(make_documents(spark, texts)).collect()
            ),
        )
        assert sorted(actual) == [
            (doc_id, 30, 90, 40, 30, 90, 1) for doc_id in range(41, 61)
        ]
        return max(stage.shuffleWriteRecords() for stage in stages)

    assert (
        measure_peak_shuffle_records(2 << 20)
        < measure_peak_shuffle_records(1 << 30) / 2
    )


def test_word_filter_prunes_only_pairs_that_fail_edit_distance_filter():
    rng = np.random.default_rng(0)
    config = PassageConfig()
    original = rng.integers(1, 500, (2_000, 2 * config.context_words), np.uint16)
    edit_rates = rng.uniform(0, 0.4, len(original))
    substituted = np.where(
        rng.random(original.shape) < edit_rates[:, None], original + 500, original
    )
    edited = [
        row[rng.random(len(row)) > rate / 4][: config.reach]
        for row, rate in zip(substituted, edit_rates)
    ]
    sides = original[:, : config.reach], np.array(edited)
    seed = np.ones((len(original) // 2, config.seed_words), np.uint16)
    contexts = [np.hstack([side[::2, ::-1], seed, side[1::2]]) for side in sides]
    is_candidate = partners._passes_word_filter(*contexts, config)
    is_match = partners._passes_edit_distance_filter(*contexts, config)
    assert is_match.any() and is_candidate[is_match].all() and not is_candidate.all()


def test_rare_and_frequent_seeds_map_to_first_occurrence(spark, tiny_batches):
    rng = random.Random(0)
    tokenized_docs = [
        ["la"] * 4,
        *(rng.choices("abcdef", k=rng.randint(0, 40)) for _ in range(60)),
        ["la"] * 90,
        ["om"] * 90,
    ]
    postings_by_seed = {}
    for doc_id, tokens in enumerate(tokenized_docs):
        for position in range(len(tokens) - 3):
            postings_by_seed.setdefault(
                tuple(tokens[position : position + 4]), []
            ).append((doc_id, position))
    shared_postings = [
        postings
        for postings in postings_by_seed.values()
        if postings[0][0] < postings[-1][0]
    ]
    expected = [
        (*posting, *postings[0], len(postings) > 2)
        for postings in shared_postings
        for posting in postings
    ]
    anchors = find_shared_seeds(
        make_documents(spark, map(" ".join, tokenized_docs)), PassageConfig()
    )
    assert sorted(anchors.drop("seed").collect()) == sorted(expected)


def test_remove_passages_keeps_first_occurrence_and_all_rows_and_columns(spark):
    passage = random_text(60, 1)
    rows = [
        (None, passage),
        (1, f"first {passage}"),
        *[(2, f"é\tbefore\n{passage} \nafter ")] * 2,
        (3, None),
        (4, passage),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"),
        "start",
        "seed",
        "holder",
        "source",
    )
    cleaned = remove_passages(docs, find_duplicate_passages(docs)).orderBy("doc_id")
    assert cleaned.columns == docs.columns
    assert [row.text for row in cleaned.collect()] == [
        passage,
        f"first {passage}",
        *["é\tbefore\nafter "] * 2,
        None,
        "",
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_empty_or_null_input_yields_no_passages(spark, texts):
    assert find_duplicate_passages(make_documents(spark, texts)).collect() == []


def test_repeated_passages_query_is_complete_and_sound(spark, small_dir):
    texts = [
        row.text
        for row in read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ]
    assert_complete_and_sound(
        texts, queries.repeated_passages(spark, small_dir).collect()
    )
