"""Byte-level BPE encoding and decoding, implemented as DuckDB queries inside each Spark partition.

No shuffle is required. Each partition loads the vocabulary into one in-memory database and keeps a bounded cache of
encoded words, so frequent words go through the recursive query only once.
"""

import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendrank.llm.batches import ColumnArrays, add_batch_columns
from lendrank.llm.corpus import sanitize_text
from lendrank.llm.vocabulary import Vocabulary, to_utf8_buffer, split_by_pattern
from lendrank.llm.words import running_total, offsets_to_text_indices

# Each row holds a token, its position and the next token. Each iteration merges the leftmost lowest-rank pair in every
# word: the pair's first row is dropped, the second takes the merged token, and later positions shift left. A word is
# finished when no mergeable pair remains. Rank and position are packed into one integer so a single `min` finds both.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state(word, position, token, next_token, finished) AS (
    SELECT word, position, token, if(lead(word) OVER along = word, lead(token) OVER along, NULL), false
    FROM word_bytes
    WINDOW along AS (ORDER BY position)
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(rank::BIGINT << 32 | position) AS packed
            FROM state JOIN merges ON left_token = token AND right_token = next_token
            WHERE NOT finished
            GROUP BY word
        ), chosen AS (
            SELECT word, (packed >> 32)::INTEGER AS merged, (packed & 4294967295)::INTEGER AS pair FROM lowest
        )
        SELECT
            word,
            if(position > pair, position - 1, position),
            if(position = pair + 1, merged, token),
            if(position = pair - 1, merged, next_token),
            pair IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT finished AND position IS DISTINCT FROM pair
    )
)
SELECT word, token FROM state WHERE finished ORDER BY position
"""

DECODE_TOKENS_SQL = """
SELECT text_number, count(*) AS n_known, unhex(string_agg(hex, '' ORDER BY position)) AS spelling
FROM text_tokens JOIN tokens USING (token)
GROUP BY text_number
"""

LONG_WORD_BYTES = 256
_REMEMBERED_TOKENS = 2_000_000
_WORDS_PER_QUERY = 20_000
_TOKENS_PER_QUERY = 200_000


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, the BPE encoding of the full text. Special token strings are encoded as ordinary text.

    Ties in rank are broken by merging the leftmost pair first. The query's cost is quadratic in word length, so words
    longer than `LONG_WORD_BYTES` use an equivalent heap-based implementation.

    Null or empty text yields an empty array. Rows are encoded independently, including duplicates. Other columns pass
    through, except that an existing `token_ids` is overwritten. Empty input yields empty output.
    """
    merges = _build_merge_table(vocabulary.ranks)

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        with _create_database(merges=merges) as database:
            encoder = _Encoder(database, vocabulary.ranks)
            for texts in batches:
                yield [encoder.encode(texts)]

    return add_batch_columns(
        docs, sanitize_text(text_column), encode_partition, "token_ids array<int>"
    )


def decode(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, overwriting any existing column of that name.

    An empty array decodes to empty bytes. A null array, or one containing a null or unknown id, decodes to null.
    """
    tokens = _build_token_table(vocabulary.ranks)

    def decode_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        with _create_database(tokens=tokens) as database:
            for id_lists in batches:
                yield [_decode_batch(database, id_lists)]

    return add_batch_columns(
        docs, F.col(ids_column), decode_partition, "decoded binary"
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Encode and then decode each text, to show that encoding is lossless. Both steps run in one Python worker."""
    merges = _build_merge_table(vocabulary.ranks)
    tokens = _build_token_table(vocabulary.ranks)

    def round_trip_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        with _create_database(merges=merges, tokens=tokens) as database:
            encoder = _Encoder(database, vocabulary.ranks)
            for id_lists in map(encoder.encode, batches):
                yield [id_lists, _decode_batch(database, id_lists)]

    return add_batch_columns(
        docs,
        sanitize_text(text_column),
        round_trip_partition,
        "token_ids array<int>, decoded binary",
    )


class _Encoder:
    """Per-partition BPE encoder that caches encoded words across batches."""

    def __init__(self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int]):
        self.database = database
        self.ranks = ranks
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if len(self.known_tokens.values) > _REMEMBERED_TOKENS:
            self._forget()
        words = split_by_pattern(texts)
        cache_indices = self._places(words.distinct)
        tokens_by_word = self.known_tokens.take(cache_indices[words.ids])
        return pa.ListArray.from_arrays(
            tokens_by_word.offsets.take(words.offsets), tokens_by_word.values
        )

    def _forget(self) -> None:
        self.known_words = pa.array([], pa.string())
        self.known_tokens = pa.array([], pa.list_(pa.int32()))

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the cache, encoding and caching any misses first."""
        indices = np.full(len(words), -1)
        matches = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)

        is_long = pc.binary_length(words).to_numpy() > LONG_WORD_BYTES
        short_misses = np.flatnonzero((indices < 0) & ~is_long)
        long_misses = np.flatnonzero((indices < 0) & is_long)
        starts = range(0, len(short_misses), _WORDS_PER_QUERY)
        short_ids = [
            self._contract(words.take(short_misses[start : start + _WORDS_PER_QUERY]))
            for start in starts
        ]
        long_ids = [
            _encode_long_word(word.encode(), self.ranks)
            for word in words.take(long_misses).to_pylist()
        ]

        misses = np.concatenate([short_misses, long_misses])
        indices[misses] = len(self.known_words) + np.arange(len(misses))
        self.known_words = pa.concat_arrays([self.known_words, words.take(misses)])
        self.known_tokens = pa.concat_arrays(
            [self.known_tokens, *short_ids, pa.array(long_ids, self.known_tokens.type)]
        )
        return indices

    def _contract(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_utf8_buffer(words)
        word_bytes = {
            "word": offsets_to_text_indices(offsets).astype(np.int32),
            "position": np.arange(len(data), dtype=np.int32),
            "token": self.byte_tokens[data],
        }
        result = (
            self.database.register("word_bytes", pa.table(word_bytes))
            .execute(MERGE_PAIRS_SQL)
            .fetchnumpy()
        )
        return pa.ListArray.from_arrays(
            running_total(np.bincount(result["word"])), result["token"]
        )


def _create_database(**tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Load the tables into an in-memory database that is limited to the task's single core and never spills to disk."""
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    database.execute("SET enable_progress_bar = false")
    for name, table in tables.items():
        database.from_arrow(table).create(name)
    return database


def _build_token_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a lookup table of token ids to hex-encoded bytes, since DuckDB's `string_agg` does not support blobs."""
    return pa.table(
        {
            "token": pa.array(ranks.values(), pa.int32()),
            "hex": [token.hex() for token in ranks],
        }
    )


def _build_merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build a table of all token pairs whose concatenation is also a token, with the merged token's rank."""
    merges = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        names=["left_token", "right_token", "rank"],
    )


def _encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode one word in O(n log n) using a heap. The result is identical to that of `MERGE_PAIRS_SQL`."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if start_by_end.get(boundary) == start and end_by_start.get(boundary) == end:
            del start_by_end[boundary], end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]


def _decode_batch(
    database: duckdb.DuckDBPyConnection, id_lists: pa.ListArray
) -> list[bytes | None]:
    ids = id_lists.flatten()
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    text_tokens = pa.table(
        {
            "text_number": np.repeat(np.arange(len(id_lists), dtype=np.int32), lengths),
            "position": np.arange(len(ids), dtype=np.int32),
            "token": ids,
        }
    )
    chunks_by_text: list[list[bytes]] = [[] for _ in lengths]
    decoded_counts = np.zeros_like(lengths)
    for start in range(0, len(ids), _TOKENS_PER_QUERY):
        database.register("text_tokens", text_tokens.slice(start, _TOKENS_PER_QUERY))
        for text_index, n_decoded, decoded_bytes in database.execute(
            DECODE_TOKENS_SQL
        ).fetchall():
            chunks_by_text[text_index].append(decoded_bytes)
            decoded_counts[text_index] += n_decoded
    valid_mask = (decoded_counts == lengths) & id_lists.is_valid().to_numpy(
        zero_copy_only=False
    )
    return [
        b"".join(chunks) if is_valid else None
        for chunks, is_valid in zip(chunks_by_text, valid_mask, strict=True)
    ]
