"""Quality filters for repetition within a document.

A word-level suffix array finds every maximal repeat, of any length and at any distance, which fixed n-gram counts
cannot do. The filters limit the fraction of the text covered by repeats and the length of the longest repeat.
Words are split on ASCII whitespace and compared exactly. No shuffle is required.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.errors import SettingsError
from lendrank.llm.batches import ColumnArrays, add_batch_columns
from lendrank.llm.corpus import sanitize_text
from lendrank.llm.suffix_array import build_suffix_array
from lendrank.llm.words import split_words, sum_by_text, offsets_to_text_indices

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, repeat_chars long, n_maximal_repeats long, "
    "longest_repeat long, most_occurrences long, repeat_spans array<struct<start long, end long>>"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Filter thresholds. Repeats under `min_repeat_words` are ignored. A text passes if it exceeds neither maximum."""

    min_repeat_words: int = 5
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 100

    def __post_init__(self) -> None:
        if self.min_repeat_words < 1:
            raise SettingsError("A repeat must be at least one word long.")


def add_repetition_metrics(
    docs: DataFrame,
    config: RepetitionConfig = RepetitionConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Add repetition metrics computed over the full text, overwriting any columns with the same names:

    - `n_words` and `word_chars`: the number of words and of code points in those words.
    - `n_repeat_words`, `repeat_chars` and `covered_fraction`: the same counts within repeats, and the fraction of code
      points covered. All occurrences count, including the first and overlapping ones.
    - `n_maximal_repeats`, `longest_repeat` (in words) and `most_occurrences` of any single repeat.
    - `repeat_spans`: the union of all occurrences, as zero-based word offsets with exclusive ends.
    - `passes_repetition_rules`: whether the text is within both limits.

    Limits are inclusive. Null and empty texts pass, with all metrics equal to 0. Each row, including duplicates, is
    evaluated independently. Empty input returns no rows.
    """

    def compute_partition_metrics(
        batches: Iterator[pa.Array],
    ) -> Iterator[ColumnArrays]:
        for texts in batches:
            yield _compute_repetition_metrics(texts, config.min_repeat_words)

    with_metrics = add_batch_columns(
        docs, sanitize_text(text_column), compute_partition_metrics, _METRICS_SCHEMA
    )
    covered_fraction = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    passes_rules = (covered_fraction <= config.max_covered_fraction) & (
        F.col("longest_repeat") <= config.max_repeat_words
    )
    return with_metrics.withColumns(
        {"covered_fraction": covered_fraction, "passes_repetition_rules": passes_rules}
    )


def symbol_count(text: Column) -> Column:
    """Count the symbols that typically indicate markup or spam."""
    return F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long")


def repeated_line_count(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def _compute_repetition_metrics(texts: pa.Array, min_length: int) -> ColumnArrays:
    words = split_words(texts)
    suffix_array = build_suffix_array(words)
    is_repeated = suffix_array.repeated_words(min_length)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]

    text_indices, repeat_lengths, occurrences = np.fromiter(
        suffix_array.maximal_repeats(min_length), np.dtype((np.int64, 3))
    ).T
    max_lengths, max_occurrences = np.zeros((2, len(texts)), np.int64)
    np.maximum.at(max_lengths, text_indices, repeat_lengths)
    np.maximum.at(max_occurrences, text_indices, occurrences)
    return [
        words.counts,
        *(
            sum_by_text(values, words.offsets)
            for values in (word_lengths, is_repeated, word_lengths * is_repeated)
        ),
        np.bincount(text_indices, minlength=len(texts)),
        max_lengths,
        max_occurrences,
        _find_repeated_spans(is_repeated, words.offsets),
    ]


def _find_repeated_spans(is_repeated: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the contiguous spans of repeated words in each text."""
    text_indices = offsets_to_text_indices(offsets)
    run_labels = np.where(is_repeated, text_indices, -1)
    first_indices = np.flatnonzero(is_repeated & (np.diff(run_labels, prepend=-1) != 0))
    last_indices = np.flatnonzero(is_repeated & (np.diff(run_labels, append=-1) != 0))
    text_starts = offsets[text_indices[first_indices]]
    spans = pa.StructArray.from_arrays(
        [first_indices - text_starts, last_indices + 1 - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_indices, offsets), spans)
