import numpy as np
import pyarrow.parquet as pq
import pytest

from lendrank.llm import queries
from lendrank.llm.binary_codes import MultiIndex, fit_quantizer
from lendrank.llm.neighbours import IndexConfig, build_index, recall
from tests.llm.samples import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def cosine_similarity_matrix(vectors):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return normalized @ normalized.T - 9 * np.eye(len(vectors))


def top_k_pairs(similarities, query_ids, k):
    return {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:k]
    }


@pytest.mark.parametrize(
    ("count", "bits"), [(1, 64), (700, 64), (300, 23), (50, 2), (20_000, 3)]
)
def test_probe_finds_each_code_within_hamming_radius_exactly_once(count, bits):
    rng = np.random.default_rng(bits)
    radii = np.arange(bits + 1).repeat(4)
    codes, query_codes = (
        rng.integers(0, 2**bits, size, np.uint64) for size in (count, len(radii))
    )
    index = MultiIndex(codes, bits)
    match_counts = np.zeros((len(query_codes), count), int)
    for step in range(bits + 1):
        for matches in index.probe(query_codes, radii, step):
            np.add.at(match_counts, matches, 1)
    assert (
        match_counts
        == (np.bitwise_count(query_codes[:, None] ^ codes) <= radii[:, None])
    ).all()


def test_learned_rotation_has_lower_quantization_error_than_random_rotations():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 16)).repeat(40, axis=0) + 0.3 * rng.normal(
        size=(480, 16)
    )
    quantizer = fit_quantizer(points)
    centred = points - quantizer.centre
    random_rotations = np.linalg.qr(rng.normal(size=(100, 16, 16))).Q
    assert quantizer.projection.T @ quantizer.projection == pytest.approx(np.eye(16))
    assert (
        np.abs(centred @ quantizer.projection).mean()
        > np.abs(centred @ random_rotations).mean(axis=(1, 2)).max()
    )


def test_nearest_neighbours_query_reaches_90_percent_recall_with_exact_scores(
    spark, medium_dir
):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    similarities = cosine_similarity_matrix(
        np.stack(embeddings["embedding"].to_numpy())
    )
    expected_pairs = top_k_pairs(similarities, range(0, len(embeddings), 50), 5)
    rows = (
        queries.nearest_neighbours(spark, medium_dir)
        .orderBy("query_id", "rank")
        .collect()
    )
    assert len(
        {(row.query_id, row.vec_id) for row in rows} & expected_pairs
    ) >= 0.9 * len(expected_pairs)
    assert [row.rank for row in rows] == [1, 2, 3, 4, 5] * (len(expected_pairs) // 5)
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row[0], row[2]] for row in rows], abs=1e-14
    )


def test_search_finds_clustered_uncentred_vectors_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (
        2
        + rng.normal(size=(30, 96)).repeat(40, axis=0)
        + 0.6 * rng.normal(size=(1_200, 96))
    ).astype("f")
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(
        vectors_df, layout=IndexConfig(sample_rows=400, task_values=40 * 96)
    )
    approx_df, exact_df = (
        index.search(vectors_df.filter("vec_id % 20 = 0"), 5, confidence)
        for confidence in (0.9, 1)
    )
    assert set(exact_df.select("query_id", "vec_id").collect()) == top_k_pairs(
        cosine_similarity_matrix(vectors), range(0, 1_200, 20), 5
    )
    assert recall(approx_df, exact_df) >= 0.9


def test_search_breaks_ties_by_smallest_id_and_ignores_invalid_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e-30, 0.0]),
        (1, [-1.0, 0.0]),
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "vector", "code", "shard", "score"
    )
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert result_df.orderBy("rank").collect() == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -1.0),
    ]


def test_search_returns_smallest_ids_for_identical_vectors(spark):
    vectors_df = table(
        spark, ((i, [0.1, 0.7, -0.3]) for i in range(300)), VECTORS_SCHEMA
    )
    result_df = build_index(vectors_df).search(vectors_df.filter("vec_id = 1"), 3)
    assert [row.vec_id for row in result_df.orderBy("rank").collect()] == [0, 2, 3]


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    assert build_index(vectors_df).search(vectors_df, 5).collect() == []
