from itertools import islice, product
from math import nan
from string import ascii_lowercase

import numpy as np
import pytest

from lendrank import schemas
from lendrank.errors import SettingsError
from lendrank.models import request_vectors
from lendrank.models.request_vectors import impute_embeddings, fit_encoder
from lendrank.queries.requests import embed_request_texts, request_embedding_accuracy
from lendrank.sources.tables import Folder
from tests.support import collect_by_key, get_physical_plan, stored_plans, table_of


def collect_filled_embeddings(spark, requests):
    records = (
        dict(zip(schemas.LEAD_REQUESTS.columns, (request_id, *request)))
        for request_id, request in enumerate(requests)
    )
    requests_df = table_of(spark, schemas.LEAD_REQUESTS, records)
    rows = (
        impute_embeddings(requests_df, fit_encoder(requests_df, size=2))
        .orderBy("request_id")
        .collect()
    )
    return [(row.embedding_source, row.embedding) for row in rows]


def test_imputes_missing_and_invalid_embeddings_from_known_words(spark):
    # Synthetic requests with two-dimensional embeddings.
    supplied = [("flat purchase", [2.0, 0.0]), ("two wheeler", [0.0, 1.0])]
    to_impute = [
        ("A FLAT", None),
        ("wheeler", [0.0, 0.0]),
        ("purchase", [1.0]),
        ("two", [nan, 1.0]),
    ]
    to_impute += [("new", None), (None, None)]
    unit_x = ("estimated", pytest.approx([1.0, 0.0], abs=1e-6))
    unit_y = ("estimated", pytest.approx([0.0, 1.0], abs=1e-6))
    assert collect_filled_embeddings(spark, supplied + to_impute) == [
        *(("supplied", vector) for _, vector in supplied),
        *(unit_x, unit_y, unit_x, unit_y, ("none", None), ("none", None)),
    ]


def test_large_vocabulary_is_not_truncated(spark, either_plan):
    words = list(map("".join, islice(product(ascii_lowercase, repeat=3), 5_000)))
    vectors = [[0.6, 0.8] if i % 2 else [1.0, 0.0] for i in range(len(words))]
    imputed = collect_filled_embeddings(
        spark, [*zip(words, vectors), *((word, None) for word in words)]
    )[len(words) :]
    assert imputed == [("estimated", pytest.approx(vector)) for vector in vectors]


def test_raises_when_all_embeddings_have_wrong_dimension(spark):
    with pytest.raises(SettingsError, match="one has 3"):
        collect_filled_embeddings(spark, [("flat", [1.0, 2.0, 3.0]), ("car", None)])


def test_skips_imputation_without_training_examples(spark):
    assert collect_filled_embeddings(spark, [("flat", None)]) == [("none", None)]


def test_returns_one_row_per_request_and_preserves_supplied_embeddings(
    spark, awkward_dir
):
    before = collect_by_key(
        Folder(spark, awkward_dir).read(schemas.LEAD_REQUESTS), "request_id"
    )
    after = collect_by_key(embed_request_texts(spark, awkward_dir), "request_id")
    assert after.keys() == before.keys()
    assert {
        len(row["embedding"])
        for row in after.values()
        if row["embedding_source"] != "none"
    } == {384}
    supplied_ids = [
        request_id
        for request_id, row in after.items()
        if row["embedding_source"] == "supplied"
    ]
    assert (
        [after[request_id]["embedding"] for request_id in supplied_ids]
        == [before[request_id]["embedding"] for request_id in supplied_ids]
        != []
    )


def test_imputed_and_supplied_embeddings_agree_on_holdout_tags(spark, medium_dir):
    report = request_embedding_accuracy(spark, medium_dir).first()
    assert report.n_requests > 200
    assert report.tag_agreement > max(0.85, report.phrase_only_agreement + 0.05)


def test_blockwise_fit_matches_dense_fit_without_joining_term_vectors(spark):
    # Synthetic requests of 12 random letters each, enough to span two blocks.
    rng = np.random.default_rng(0)
    texts = rng.choice(list("abcdefghijkl"), (9_000, 12)).tolist()
    vectors = rng.random((9_000, 2), np.float32)
    term_sets = [{*words, *map(" ".join, zip(words, words[1:]))} for words in texts]
    vocabulary = sorted(set().union(*term_sets))
    doc_term_matrix = np.array(
        [[term in terms for term in vocabulary] for terms in term_sets], float
    )
    expected = np.zeros((len(vocabulary), 2))
    assert doc_term_matrix.sum() > request_vectors._TERMS_PER_BLOCK
    for step_size in request_vectors._STEP_SIZES:
        scaled_residuals = (vectors - doc_term_matrix @ expected) / doc_term_matrix.sum(
            axis=1, keepdims=True
        )
        expected += (
            step_size
            * doc_term_matrix.T
            @ scaled_residuals
            / (doc_term_matrix.sum(axis=0)[:, None] + request_vectors._DAMPING)
        )

    rows = zip(range(len(texts)), map(" ".join, texts), vectors.tolist())
    requests_df = table_of(
        spark,
        schemas.LEAD_REQUESTS,
        (dict(zip(schemas.LEAD_REQUESTS.columns, row)) for row in rows),
    )
    with stored_plans(spark) as plans:
        encoder = fit_encoder(requests_df, size=2)
    assert np.array(
        [vector for _, vector in sorted(encoder.term_vectors.collect())]
    ) == pytest.approx(expected)
    assert not [plan for plan in plans if "Join" in plan]
    assert "Broadcast" not in get_physical_plan(impute_embeddings(requests_df, encoder))
