"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Count new or changed documents with `count_tokens`, convert the counts to deltas with `build_insert_deltas`,
`build_delete_deltas` or `build_update_deltas`, and commit them to a `TokenRollup`. A commit reads only the deltas and
the previous totals, never the corpus.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendrank.errors import LendrankError
from lendrank.functions.logic import any_of
from lendrank.llm.batches import ColumnArrays, add_batch_columns
from lendrank.llm.corpus import sanitize_text
from lendrank.llm.vocabulary import Vocabulary, split_by_pattern
from lendrank.llm.words import sum_by_text
from lendrank.sources import files
from lendrank.sources.scratch import materialize
from lendrank.sources.small import create_local_df

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("n_documents", "n_tokens", "n_bytes")
_TOTALS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in GROUP_COLUMNS),
        *(f"{name} long" for name in MEASURE_COLUMNS),
    ]
)
_COMMIT_NAME_PATTERN = re.compile(r"(\d{9})-(.*)")
_WORD_CACHE_SIZE = 1 << 18


class RejectedBatchError(LendrankError):
    """Raised when a batch of deltas is inconsistent with the rollup's current totals."""


def count_tokens(docs: DataFrame, vocabularies: Sequence[Vocabulary]) -> DataFrame:
    """Count tokens, returning one row per input row and vocabulary.

    The output columns are `doc_id`, `source`, `lang`, `tokenizer_version`, `n_tokens` and `n_bytes`. Texts are counted
    in full, and null text is treated as empty. Duplicate rows are counted separately and extra columns are ignored.
    Empty input returns no rows.
    """

    def count_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        encoders = [_build_word_encoder(vocabulary) for vocabulary in vocabularies]

        @lru_cache(_WORD_CACHE_SIZE)
        def count_word_tokens(word: str) -> tuple[int, ...]:
            return tuple(len(encoder.encode_ordinary(word)) for encoder in encoders)

        for texts in batches:
            words = split_by_pattern(texts)
            counts_by_word = np.array(
                [count_word_tokens(word) for word in words.distinct.to_pylist()]
            ).reshape(-1, len(encoders))
            yield [
                np.column_stack(
                    [
                        sum_by_text(counts[words.ids], words.offsets)
                        for counts in counts_by_word.T
                    ]
                ).tolist()
            ]

    sanitized_docs = docs.select(
        "doc_id", "source", "lang", sanitize_text("text").alias("text")
    )
    docs_with_counts = add_batch_columns(
        sanitized_docs, F.col("text"), count_partition, "counts array<long>"
    )
    counts_by_version = F.map_from_arrays(
        F.lit([vocabulary.version for vocabulary in vocabularies]), "counts"
    )
    return docs_with_counts.select(
        "doc_id",
        "source",
        "lang",
        F.explode(counts_by_version).alias("tokenizer_version", "n_tokens"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas for inserted documents."""
    return _to_signed_counts(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given the counts they were inserted with."""
    return _to_signed_counts(counts, -1)


def build_update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace the old counts with the new ones. A document's source or language may change."""
    return build_delete_deltas(old_counts).unionByName(build_insert_deltas(new_counts))


class TokenRollup:
    """Running totals stored as one Parquet subdirectory per committed batch. Only one job may commit at a time.

    Each subdirectory is named with the batch id and holds a snapshot of the totals after that batch. It is ignored
    until Spark marks it complete, so the id and the totals become visible atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def totals(self) -> DataFrame:
        """Return the `MEASURE_COLUMNS` totals by `GROUP_COLUMNS`, omitting all-zero groups.

        A null source or language forms its own group.
        """
        latest_commit = next(
            filter(self._is_complete, reversed(self._attempts())), None
        )
        if latest_commit is None:
            return create_local_df(self.spark, [], StructType.fromDDL(_TOTALS_SCHEMA))
        return self.spark.read.schema(_TOTALS_SCHEMA).parquet(
            f"{self.path}/{latest_commit[0]}"
        )

    def committed_batches(self) -> list[str]:
        """Return the ids of the committed batches, oldest first."""
        return [
            unquote(attempt[2])
            for attempt in self._attempts()
            if self._is_complete(attempt)
        ]

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply deltas to the totals idempotently. Return True if applied, or False if `batch_id` was already committed.

        The whole batch is rejected if it would make any total negative. An empty batch only records its id.
        This method can be passed to a streaming query's `foreachBatch`.
        """
        attempts = self._attempts()
        quoted_id = quote(str(batch_id), safe="")
        if any(
            attempt[2] == quoted_id and self._is_complete(attempt)
            for attempt in attempts
        ):
            return False
        combined = self.totals().unionByName(
            deltas.select(*GROUP_COLUMNS, *MEASURE_COLUMNS)
        )
        sums = combined.groupBy(*GROUP_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in MEASURE_COLUMNS)
        )
        totals = materialize(
            sums.filter(any_of(F.col(name) != 0 for name in MEASURE_COLUMNS))
        )
        if negative_row := totals.filter(
            any_of(F.col(name) < 0 for name in MEASURE_COLUMNS)
        ).first():
            raise RejectedBatchError(
                f"Batch {batch_id} takes out more than was put in: {negative_row.asDict()}."
            )
        sequence_number = int(attempts[-1][1]) + 1 if attempts else 0
        totals.write.parquet(f"{self.path}/{sequence_number:09}-{quoted_id}")
        return True

    def _attempts(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(
                    _COMMIT_NAME_PATTERN.fullmatch,
                    files.list_names(self.spark, self.path),
                ),
            )
        )

    def _is_complete(self, attempt: re.Match) -> bool:
        return (
            files.get_completion_time(self.spark, f"{self.path}/{attempt[0]}")
            is not None
        )


def _build_word_encoder(vocabulary: Vocabulary) -> tiktoken.Encoding:
    """Build an encoder that treats its entire input as a single word."""
    return tiktoken.Encoding(
        vocabulary.version,
        pat_str="(?s).+",
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def _to_signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    measures = (F.lit(1), F.col("n_tokens"), F.col("n_bytes"))
    deltas = (sign * F.coalesce(measure.cast("long"), F.lit(0)) for measure in measures)
    return counts.select(
        *(F.col(name).cast("string") for name in GROUP_COLUMNS), *deltas
    ).toDF(*GROUP_COLUMNS, *MEASURE_COLUMNS)
