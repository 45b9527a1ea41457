import random
import re
from itertools import combinations, pairwise

import pytest

from lendrank.errors import SettingsError
from lendrank.llm import jaccard_join, queries
from lendrank.llm.batches import map_groups
from lendrank.llm.components import connected_components
from lendrank.llm.corpus import read_table
from lendrank.llm.jaccard_join import (
    JaccardJoin,
    SimilarityConfig,
    drop_near_duplicates,
)
from lendrank.llm.minhash import Banding, choose_banding
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_words,
    random_text,
    table,
    with_conflicting_columns,
    words,
)


def brute_force_similar_pairs(texts):
    tokenized = enumerate(
        re.findall(r"[^ \t-\r]+", (text or "").lower()) for text in texts
    )
    shingles = {
        doc_id: {tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))}
        for doc_id, tokens in tokenized
        if tokens
    }
    scores = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in combinations(shingles, 2)
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def brute_force_clusters(texts):
    pairs, cluster_ids = brute_force_similar_pairs(texts), list(range(len(texts)))
    for pair in pairs:
        merged_ids = {cluster_ids[doc_id] for doc_id in pair}
        cluster_ids = [
            min(merged_ids) if cluster_id in merged_ids else cluster_id
            for cluster_id in cluster_ids
        ]
    return [
        (doc_id, cluster_ids[doc_id], sum(doc_id in pair for pair in pairs))
        for doc_id in range(len(texts))
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    cluster_base = words(150, 1)
    chain_base = words(200, 2)
    short_base = words(14, 3)
    dense_cluster = [
        replace_words(cluster_base, rng.sample(range(150), rng.randint(0, 4)), i)
        for i in range(70)
    ]
    chain = [replace_words(chain_base, range(0, 21 * step, 7)) for step in range(8)]
    near_threshold = [short_base, short_base[:12], short_base[3:]]
    long_docs = [
        words(30_000, 4),
        replace_words(words(30_000, 4), range(0, 30_000, 100)),
        words(15_000, 4),
    ]
    texts = [
        *map(" ".join, dense_cluster + chain + near_threshold + long_docs),
        *EDGE_CASE_TEXTS * 2,
        "ONE\n",
        random_text(90, 5),
    ]
    return rng.sample(texts, len(texts))


def test_clusters_and_pair_counts_match_brute_force(spark, texts, either_plan):
    assert sorted(
        JaccardJoin(make_documents(spark, texts)).classes().collect()
    ) == brute_force_clusters(texts)


def test_splitting_group_into_blocks_does_not_drop_or_duplicate_pairs(
    spark, texts, tiny_batches
):
    join = JaccardJoin(
        make_documents(spark, texts),
        SimilarityConfig(cell_texts=7, cell_shingles=20_000),
    )
    assert sorted(join.classes().collect()) == brute_force_clusters(texts)
    original_ids = {row.original_id for row in join.membership().collect()}
    expected = [
        (*pair, score)
        for pair, score in brute_force_similar_pairs(texts).items()
        if original_ids.issuperset(pair)
    ]
    assert sorted(join.pairs().collect()) == expected


def test_dense_core_optimization_preserves_clusters_and_pair_counts(spark, texts):
    join = JaccardJoin(
        make_documents(spark, texts), SimilarityConfig(cell_texts=7, crowd_texts=2)
    )
    expected = brute_force_clusters(texts)
    assert sorted(join.classes().collect()) == expected
    assert sorted(join.class_ids().collect()) == [row[:2] for row in expected]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    row_counts = []

    def spy_map_groups(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", spy_map_groups)
    base_words = words(200, 1)
    docs_df = make_documents(
        spark, [" ".join(replace_words(base_words, [i % 200], i)) for i in range(3_000)]
    )
    assert (
        JaccardJoin(docs_df).classes().drop("doc_id").collect() == [(0, 2_999)] * 3_000
    )
    assert row_counts == [0]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.95), (0.95, 0.99), (1.0, 0.99)]
)
def test_choose_banding_uses_minimum_bands_for_target_recall(threshold, recall):
    banding = choose_banding(threshold, recall, 192)
    assert banding.bands * banding.rows <= 192
    assert (
        Banding(banding.bands - 1, banding.rows).candidate_probability(threshold)
        < recall
    )
    assert banding.candidate_probability(threshold) >= recall


def test_choose_banding_rejects_unreachable_recall():
    with pytest.raises(SettingsError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 16)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((200, leaf) for leaf in range(100, 110)),
        (101, 200),
        (300, 300),
    ]
    roots = dict(connected_components(table(spark, edges, "a long, b long")).collect())
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 110), 200], 100
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    rows = [
        (5, random_text(50, 1)),
        (2, random_text(51, 1)),
        (2, random_text(51, 1)),
        (None, random_text(50, 1)),
        (7, None),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"),
        "class_id",
        "id",
        "row",
        "count",
        "bands",
    )
    docs_df = docs_df.select(*reversed(docs_df.columns))
    deduped_df = drop_near_duplicates(docs_df).orderBy("doc_id")
    assert deduped_df.columns == docs_df.columns
    assert deduped_df.collect() == [docs_df.collect()[i] for i in (3, 1, 4)]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, texts):
    assert JaccardJoin(
        make_documents(spark, texts)
    ).classes().collect() == brute_force_clusters(texts)


def test_near_duplicate_query_matches_brute_force(spark, tiny_dir):
    corpus_texts = [
        row.text
        for row in read_table(spark, tiny_dir, "documents").orderBy("doc_id").collect()
    ]
    assert sorted(
        queries.near_duplicate_classes(spark, tiny_dir).collect()
    ) == brute_force_clusters(corpus_texts)
