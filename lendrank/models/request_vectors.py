"""Impute sentence embeddings for lead requests that arrive without one.

An imputed embedding must be in the same vector space as the tag prototypes, but the caller owns the original encoder.
This module approximates it with a least-squares fit from unigrams and bigrams to the embeddings supplied with other
requests. Term vectors are stored in a DataFrame, so the vocabulary size is unbounded.

A vector is hundreds of times larger than its term. To limit shuffle size, requests are hash-partitioned into *blocks*
of bounded size, and each term vector is shuffled once per block that uses it rather than once per request.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import NGram
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendrank.errors import SettingsError
from lendrank.functions.logic import case_when
from lendrank.functions.vectors import cosine_similarity, is_valid_vector
from lendrank.operators.requests import with_phrase_tags, with_tags
from lendrank.operators.sampling import in_rough_holdout
from lendrank.settings import DEFAULTS, RequestSettings
from lendrank.sources.scratch import materialize
from lendrank.sources.small import create_local_df

# Each pass updates a term's vector by the step size times its mean share of its requests' residuals. Step sizes derived
# from the roots of a Chebyshev polynomial of the fourth kind minimize the worst-case error for this number of passes.
# Many more passes would overfit rare terms.
_NUM_PASSES = 6
_STEP_SIZES = [
    math.sin(math.pi * root / (2 * _NUM_PASSES + 1)) ** -2
    for root in range(_NUM_PASSES, 0, -1)
]
# Added to each term's request count to shrink the vectors of rare terms.
_DAMPING = 0.3
_TERMS_PER_BLOCK = 150_000
_BLOCK_TOTALS_SCHEMA = "term string, user long, n_requests long, total array<double>"


@dataclass(frozen=True)
class TextEncoder:
    """Embeds a text as the L2-normalized sum of its term vectors, using a `term` to `vector` lookup table."""

    term_vectors: DataFrame
    size: int

    def with_estimate(self, requests: DataFrame, output_col: str) -> DataFrame:
        """Add the estimated embedding of each `request_text`, or null if all its terms are out of vocabulary."""
        blocks_df = _assign_blocks(_with_terms(requests).select("request_id", "terms"))
        block_terms_df = blocks_df.select(
            "block", F.explode("terms").alias("term")
        ).distinct()
        vectors_df = block_terms_df.join(
            self.term_vectors.hint("merge"), "term"
        ).withColumnRenamed("block", "user")
        schema = f"request_id {requests.schema['request_id'].dataType.simpleString()}, vector array<float>"
        estimates_df = (
            blocks_df.groupBy("block")
            .cogroup(vectors_df.groupBy("user"))
            .applyInArrow(_estimate_block_embeddings, schema)
        )
        renamed_df = estimates_df.toDF("request_id", output_col).hint("merge")
        return requests.join(renamed_df, "request_id", "left").select(
            *requests.columns, output_col
        )


def fit_encoder(
    requests: DataFrame, size: int = DEFAULTS.requests.vector_size
) -> TextEncoder:
    """Fit an encoder on the requests that have both text and a valid embedding of the given size.

    Raises `SettingsError` if embeddings are present but none has that size.
    """
    _validate_embedding_size(requests, size)
    valid_df = _with_terms(requests.filter(is_valid_vector(F.col("embedding"), size)))
    train_df = _assign_blocks(valid_df.select("request_id", "terms", "embedding"))

    term_totals_df = _aggregate_by_term(
        create_local_df(
            requests.sparkSession, [], StructType.fromDDL(_BLOCK_TOTALS_SCHEMA)
        )
    )
    for step_size in _STEP_SIZES:
        term_totals_df = _update_term_vectors(train_df, term_totals_df, step_size)
    vector = _scale_vector(F.col("total"), 1 / (F.col("n_requests") + _DAMPING))
    return TextEncoder(
        materialize(term_totals_df.select("term", vector.alias("vector"))), size
    )


def impute_embeddings(requests: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Impute each missing or invalid `embedding` and set `embedding_source` to 'supplied', 'estimated' or 'none'."""
    is_supplied = is_valid_vector(F.col("embedding"), encoder.size)
    supplied_df = requests.filter(is_supplied).withColumn(
        "embedding_source", F.lit("supplied")
    )
    estimated_df = encoder.with_estimate(
        requests.filter(~is_supplied).drop("embedding"), "embedding"
    )
    source = case_when([(F.col("embedding").isNotNull(), "estimated")], "none")
    return supplied_df.unionByName(estimated_df.withColumn("embedding_source", source))


def evaluate_holdout(
    requests: DataFrame,
    prototypes_df: DataFrame,
    seed: int,
    settings: RequestSettings = DEFAULTS.requests,
) -> DataFrame:
    """Return one row with mean cosine similarity and tag agreement on a 20% holdout of the supplied embeddings.

    `phrase_only_agreement` is the baseline: the fraction of requests that get the same two tags without an embedding.
    """
    _validate_embedding_size(requests, settings.vector_size)
    supplied_df = requests.filter(
        is_valid_vector(F.col("embedding"), settings.vector_size)
    )
    is_holdout = in_rough_holdout("request_id", seed)
    encoder = fit_encoder(supplied_df.filter(~is_holdout), settings.vector_size)
    holdout_df = materialize(
        encoder.with_estimate(supplied_df.filter(is_holdout), "estimate")
    )
    tags = F.struct("product", "occupation")
    phrase_tagged_df = with_phrase_tags(holdout_df, settings).withColumn(
        "by_phrase", tags
    )
    embedding_tagged_df = with_tags(
        phrase_tagged_df, prototypes_df, settings
    ).withColumns(
        {
            "by_supplied": tags,
            "similarity": cosine_similarity(F.col("embedding"), F.col("estimate")),
        }
    )
    return with_tags(
        embedding_tagged_df.withColumn("embedding", F.col("estimate")),
        prototypes_df,
        settings,
    ).agg(
        F.count("*").alias("n_requests"),
        F.avg("similarity").alias("mean_similarity"),
        F.avg((tags == F.col("by_supplied")).cast("int")).alias("tag_agreement"),
        F.avg((F.col("by_phrase") == F.col("by_supplied")).cast("int")).alias(
            "phrase_only_agreement"
        ),
    )


def _validate_embedding_size(requests: DataFrame, size: int) -> None:
    sizes_df = requests.select(F.size("embedding").alias("size")).filter(
        F.col("size") > 0
    )
    if sizes_df.filter(F.col("size") == size).isEmpty() and (
        mismatch := sizes_df.first()
    ):
        raise SettingsError(
            f"No request has a vector of {size} numbers, one has {mismatch[0]}: set requests.vector_size."
        )


def _with_terms(requests: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("request_text", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    bigrams_df = NGram(n=2, inputCol="words", outputCol="pairs").transform(
        requests.withColumn("words", words)
    )
    return bigrams_df.withColumn("terms", F.array_union("words", "pairs"))


def _assign_blocks(requests: DataFrame) -> DataFrame:
    """Drop requests without terms and assign the rest to a `block` by hashing `request_id`."""
    nonempty_df = materialize(requests.filter(F.size("terms") > 0))
    (term_count,) = nonempty_df.agg(F.sum(F.size("terms"))).first()
    block_count = math.ceil((term_count or 1) / _TERMS_PER_BLOCK)
    return nonempty_df.withColumn(
        "block", F.pmod(F.xxhash64("request_id"), F.lit(block_count))
    )


def _update_term_vectors(
    train_df: DataFrame, term_totals_df: DataFrame, step_size: float
) -> DataFrame:
    """Run one update pass over the term vectors, splitting each request's residual evenly among its terms."""

    def fit_block(requests: pa.Table, known: pa.Table) -> pa.Table:
        terms = (
            known["term"].combine_chunks()
            if len(known)
            else pc.list_flatten(requests["terms"]).unique()
        )
        row_indices, term_indices = _find_term_occurrences(requests, terms)
        block_counts = np.bincount(term_indices)
        targets = _to_column_matrix(requests["embedding"])
        prior_totals, residuals = 0.0, targets
        if len(known):
            totals = _to_column_matrix(known["total"])
            global_counts = known["n_requests"].to_numpy()
            request_indices = pc.index_in(
                requests["request_id"], requests["request_id"].unique()
            ).to_numpy()
            residuals = (
                targets
                - _scatter_add(
                    totals / (global_counts + _DAMPING),
                    term_indices,
                    request_indices[row_indices],
                )[:, request_indices]
            )
            # Each block carries forward its share of the previous total, which avoids a join with the previous vectors.
            prior_totals = totals * (block_counts / global_counts)
        updated_totals = prior_totals + _scatter_add(
            residuals * (step_size / np.bincount(row_indices)),
            row_indices,
            term_indices,
        )
        block_ids = pa.repeat(requests["block"][0], len(terms))
        return pa.table(
            {
                "term": terms,
                "user": block_ids,
                "n_requests": block_counts,
                "total": _to_list_array(updated_totals),
            }
        )

    replicated_df = term_totals_df.select(
        "term", "n_requests", "total", F.explode("users").alias("user")
    )
    return _aggregate_by_term(
        train_df.groupBy("block")
        .cogroup(replicated_df.groupBy("user"))
        .applyInArrow(fit_block, _BLOCK_TOTALS_SCHEMA)
    )


def _aggregate_by_term(block_totals_df: DataFrame) -> DataFrame:
    """Sum block totals by term, listing its blocks in `users`. A term's vector is `total / (n_requests + _DAMPING)`."""
    return block_totals_df.groupBy("term").agg(
        F.collect_list("user").alias("users"),
        F.sum("n_requests").alias("n_requests"),
        _vector_sum("total").alias("total"),
    )


def _estimate_block_embeddings(requests: pa.Table, known: pa.Table) -> pa.Table:
    """Return the L2-normalized sum of each request's known term vectors, omitting requests whose sum has zero norm."""
    request_ids = requests["request_id"].unique()
    if not len(known):
        return pa.table(
            {
                "request_id": request_ids[:0],
                "vector": pa.array([], pa.list_(pa.float32())),
            }
        )
    row_indices, term_indices = _find_term_occurrences(
        requests, known["term"].combine_chunks()
    )
    totals = _scatter_add(
        _to_column_matrix(known["vector"]),
        term_indices,
        pc.index_in(requests["request_id"], request_ids).to_numpy()[row_indices],
    )
    norms = np.linalg.norm(totals, axis=0)
    nonzero_indices = np.flatnonzero(norms > 0)
    unit_vectors = (totals[:, nonzero_indices] / norms[nonzero_indices]).astype(
        np.float32
    )
    return pa.table(
        {
            "request_id": request_ids.take(nonzero_indices),
            "vector": _to_list_array(unit_vectors),
        }
    )


def _find_term_occurrences(
    requests: pa.Table, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the request row index and term index of every occurrence of the given terms."""
    term_lists = requests["terms"].combine_chunks()
    term_indices = pc.index_in(term_lists.flatten(), terms)
    row_indices = term_lists.value_parent_indices().filter(term_indices.is_valid())
    return row_indices.to_numpy(), term_indices.drop_null().to_numpy()


def _scatter_add(
    matrix: np.ndarray, source_indices: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Sum the columns at `source_indices` into the output columns at the corresponding `target_indices`."""
    source_indices, target_indices = source_indices.astype(
        np.intp
    ), target_indices.astype(np.intp)
    return np.array(
        [np.bincount(target_indices, values[source_indices]) for values in matrix]
    )


def _to_column_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one column per vector."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .reshape(len(vectors), -1)
        .T.astype(np.float64, order="C")
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, len(matrix)), matrix.T.ravel()
    )


def _vector_sum(column: str) -> Column:
    return vector_to_array(Summarizer.sum(array_to_vector(F.col(column))))


def _scale_vector(vector: Column, factor: Column) -> Column:
    return F.transform(vector, lambda value: value * factor)
