"""Text quality classifier trained on graded ratings, using ordinal regression on hashed text features.

A single weight vector scores each text, and increasing thresholds convert the score into a probability per grade. These
give the expected grade, used for ranking, and the probability of reaching a minimum grade, used for filtering.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.llm.batches import ColumnArrays, add_batch_columns
from lendrank.llm.corpus import select_texts_by_id, sanitize_text
from lendrank.llm.ordinal import CsrMatrix, fit_cumulative_link, sigmoid
from lendrank.llm.words import (
    hash_strings,
    mix_bits,
    split_words,
    offsets_to_text_indices,
)
from lendrank.sources.scratch import materialize

HASH_BITS = 20
# Prefix lengths used as stems, so that rare inflections and compounds of a word share features.
_STEM_LENGTHS = (4, 6, 8)
# Word shape symbol for a run of each character class: "Hello42!" has the shape "Aa0!".
_SHAPE_CLASSES = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
# Upweight the few shape and repetition features so that the many stem features do not dominate them.
_FORM_WEIGHT = 2.0
_SMOOTHING_DOCUMENTS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The model is fitted on the driver, on at most `max_rows` rated texts and `max_bytes` total."""

    max_rows: int = 8_000
    max_bytes: int = 32 << 20
    prior_deviation: float = 10.0
    max_iterations: int = 120


@dataclass(frozen=True)
class QualityModel:
    """A fitted ordinal regression model. `thresholds[k]` is the score at which P(grade > `grades[k]`) is 0.5."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def grade(
        self,
        docs: DataFrame,
        min_grade: int,
        min_probability: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Add or overwrite the columns `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and `kept`.

        Each row, including duplicates, is scored independently on its full text. `kept` is true when `tail_probability`
        is at least `min_probability`. Null texts and texts without words get null scores and are not kept. A model
        trained on no ratings returns null scores and keeps every text that has words. Empty input returns no rows.
        """

        def grade_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
            weights = np.zeros(1 << HASH_BITS)
            weights[self.features] = self.weights
            for texts in batches:
                feature_matrix = hashed_features(texts)
                has_words = np.diff(feature_matrix.offsets) > 0
                if len(self.grades) == 0:
                    yield [[None] * len(texts), [None] * len(texts), has_words]
                    continue
                prob_at_least = sigmoid(
                    feature_matrix.times(weights)[:, None]
                    - [-np.inf, *self.thresholds, np.inf]
                )
                expected_grade = (-np.diff(prob_at_least) * self.grades).sum(axis=1)
                tail_prob = prob_at_least[:, np.searchsorted(self.grades, min_grade)]
                keep_mask = has_words & (tail_prob >= min_probability)
                yield [
                    pa.array(expected_grade, mask=~has_words),
                    pa.array(tail_prob, mask=~has_words),
                    keep_mask,
                ]

        schema = "expected_grade double, tail_probability double, kept boolean"
        return add_batch_columns(
            docs, sanitize_text(text_column), grade_partition, schema
        )


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model on documents (`doc_id`, `text`) and ratings (`doc_id`, integer `grade`, where higher is better).

    Multiple ratings of a document are averaged and rounded. Null ratings and ratings of unknown documents are ignored.
    If the training sample contains only one grade, the model always predicts it.
    """
    sample = _sample_rated_texts(
        select_texts_by_id(docs, "doc_id", "text"), ratings, config
    )
    feature_matrix, sample_grades = _collect_features(sample)
    grades, levels = np.unique(sample_grades, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(0, np.int32), np.zeros(0))
    is_used = np.bincount(feature_matrix.columns, minlength=1 << HASH_BITS) > 0
    feature_matrix = CsrMatrix(
        feature_matrix.offsets,
        (np.cumsum(is_used) - 1)[feature_matrix.columns],
        feature_matrix.values,
    )
    prior_stddevs = config.prior_deviation * _compute_max_log_odds(
        feature_matrix, levels, is_used.sum()
    )
    weights, thresholds = fit_cumulative_link(
        feature_matrix, levels, prior_stddevs, config.max_iterations
    )
    return QualityModel(
        grades,
        thresholds,
        np.flatnonzero(is_used).astype(np.int32),
        weights.astype(np.float32),
    )


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Map the binary `quality` and `toxic` flags to a grade: 0 (toxic), 1 (low quality), 2 (good) or null (unknown)."""
    grade = F.when(F.col("toxic") == 1, 0).when(
        F.col("toxic") == 0, 1 + F.col("quality")
    )
    return labels.select("doc_id", grade.alias("grade"))


def hashed_features(texts: pa.Array) -> CsrMatrix:
    """Return the square-root frequencies of each text's hashed stems, word shapes and consecutive repeated words."""
    words = split_words(texts)
    normalized = pc.utf8_lower(pc.utf8_trim(words.distinct, string.punctuation))
    shapes = words.distinct
    for pattern, symbol in _SHAPE_CLASSES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)

    text_indices = offsets_to_text_indices(words.offsets)
    stems = (pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS)
    shape_hashes, *stem_hashes = (
        (mix_bits(hash_strings(tokens) + salt) >> (64 - HASH_BITS)).astype(np.int64)
        for salt, tokens in enumerate((shapes, *stems))
    )
    # Stems hash to odd columns and shapes to even columns. Column 0 counts consecutive repeated words.
    flat_indices = [
        (text_indices << HASH_BITS) | columns[words.ids]
        for columns in (shape_hashes & ~1, *(hashes | 1 for hashes in stem_hashes))
    ]
    flat_indices.append(
        text_indices[1:][(np.diff(words.ids) == 0) & (np.diff(text_indices) == 0)]
        << HASH_BITS
    )
    nonzero_indices, counts = np.unique(
        np.concatenate(flat_indices), return_counts=True
    )
    rows, columns = np.divmod(nonzero_indices, 1 << HASH_BITS)
    values = np.sqrt(counts / words.counts[rows]) * np.where(
        columns & 1, 1.0, _FORM_WEIGHT
    )
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return CsrMatrix(offsets, columns.astype(np.int32), values.astype(np.float32))


def _sample_rated_texts(
    texts: DataFrame, ratings: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample rated texts deterministically, ordered by a hash of their id, within the row and byte limits."""
    grades = (
        ratings.groupBy("doc_id")
        .agg(F.round(F.avg("grade")).cast("int").alias("grade"))
        .dropna()
    )
    rated = grades.join(texts.select("doc_id"), "doc_id").withColumn(
        "turn", F.xxhash64("doc_id")
    )
    sampled_ratings = F.broadcast(rated.orderBy("turn").limit(config.max_rows))
    sample = materialize(texts.join(sampled_ratings, "doc_id")).filter(
        F.col("text").rlike(r"\S")
    )
    remaining_bytes = config.max_bytes
    excluded_hashes = []
    for id_hash, size in sorted(
        sample.select("turn", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_hashes.append(id_hash)
    return sample.filter(~F.col("turn").isin(excluded_hashes))


def _collect_features(sample: DataFrame) -> tuple[CsrMatrix, np.ndarray]:
    def featurize_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        for matrix in map(hashed_features, batches):
            yield [
                pa.ListArray.from_arrays(matrix.offsets, array)
                for array in (matrix.columns, matrix.values)
            ]

    featurized = add_batch_columns(
        sample,
        F.col("text"),
        featurize_partition,
        "columns array<int>, values array<float>",
    )
    table = featurized.drop("text").toArrow().sort_by("turn")
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    feature_matrix = CsrMatrix(
        columns.offsets.to_numpy(), columns.values.to_numpy(), values.values.to_numpy()
    )
    return feature_matrix, table["grade"].to_numpy()


def _compute_max_log_odds(
    feature_matrix: CsrMatrix, levels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's maximum absolute log-count ratio across the grade thresholds.

    Scaling the prior by this lets a few discriminative words outweigh the many neutral ones (Wang and Manning, 2012).
    """
    presence = CsrMatrix(
        feature_matrix.offsets,
        feature_matrix.columns,
        np.ones(len(feature_matrix.columns), np.float32),
    )
    max_log_odds = np.zeros(num_features)
    for level in range(levels.max()):
        low_freq, high_freq = (
            (
                presence.column_sums(mask, num_features)
                + _SMOOTHING_DOCUMENTS * mask.mean()
            )
            / mask.mean()
            for mask in (levels <= level, levels > level)
        )
        max_log_odds = np.maximum(max_log_odds, np.abs(np.log(low_freq / high_freq)))
    return max_log_odds
