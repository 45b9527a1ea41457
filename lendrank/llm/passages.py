"""Detect and remove exact and near-duplicate passages across documents.

1. Join each k-mer seed to its first occurrence in the corpus. Seeds are short enough to survive the allowed edits.
   A seed that appears in a million documents produces a million anchors rather than a quadratic number.
2. Chain each document's anchors per source document (`chaining.chain_anchors`).
3. Fetch only the words around each chain from its two documents and align them.

These steps can miss a passage made up of common phrases, because each seed may point to a different document that
contains only that phrase. In regions where every seed is frequent (three or more occurrences), all full-length windows
are therefore also compared by hash. Together, the two methods find every exact duplicate of the minimum length.

Both methods can still miss an edited passage. Each uncovered seed that could be part of a passage is therefore compared
with all its earlier occurrences (`partners`), and the resulting anchors also go through steps 2 and 3. Exact copies are
already covered by then. A common phrase in otherwise different texts has a cost quadratic in its frequency, so the
comparisons are split into tiles of bounded size.

Each step materializes a compact result and releases its shuffle files, and tiles are processed in waves sized in
proportion to the input texts. Peak disk usage therefore depends on the largest step, not the sum of all steps.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import regex
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendrank.llm.batches import (
    ColumnArrays,
    add_batch_columns,
    map_batches,
    map_groups,
    temp_column_name,
)
from lendrank.llm.corpus import select_texts_by_id, sanitize_text
from lendrank.llm.excerpts import (
    Excerpt,
    Passage,
    PassageConfig,
    ExcerptRequest,
    SharedSeed,
    compare_excerpts,
    drop_nested_passages,
    plan_partner_requests,
    plan_requests,
)
from lendrank.llm.partners import (
    generate_candidate_pairs,
    select_best_sources,
    find_uncovered_seeds,
    find_candidate_groups,
)
from lendrank.llm.seeds import ANCHOR_SCHEMA, first_occurrence, find_shared_seeds
from lendrank.llm.skew import with_group_aggregates
from lendrank.llm.words import (
    concat_ranges,
    running_total,
    split_words,
    offsets_to_text_indices,
)
from lendrank.operators.screening import split_by_key_filter
from lendrank.sources.scratch import materialize_and_release

_WORDS_PER_FETCH = 250_000
_TILE_SIDE = 4096
# Size each wave so its contexts are about as large as the input texts, with a lower bound for small inputs.
_WAVE_BYTES_PER_WORD = 6
_LEAST_WAVE_BYTES = 256 << 20
_WORD_PATTERN = regex.compile(r"[^ \t-\r]+")
_REQUEST_SCHEMA = "holder long, part int, start int, end int, anchors array<int>"
_PASSAGE_SCHEMA = "start int, end int, source_doc_id long, source_start int, source_end int, n_edits int"
_OCCURRENCE_SCHEMA = "position int, seed long, is_open boolean, continues boolean, tile_rows int, tile_columns int"
_WINDOW_SCHEMA = "hash long, position int, covered boolean"


def find_duplicate_passages(
    docs: DataFrame,
    config: PassageConfig = PassageConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the passages that each document shares with a document that has a smaller id.

    The output columns are `doc_id`, `start`, `end`, `source_doc_id`, `source_start`, `source_end` and `n_edits`.
    Positions are zero-based word offsets with exclusive ends. Words are split on ASCII whitespace and compared exactly.
    Passages from different sources may overlap. Null, empty or too-short texts produce no passages. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored. Empty input returns no rows.
    """
    texts = select_texts_by_id(docs, id_column, text_column)
    shared_seeds = materialize_and_release(
        _group_seeds_by_document(find_shared_seeds(texts, config))
    )
    requests = materialize_and_release(
        _build_excerpt_requests(shared_seeds, plan_requests, config)
    )
    alignments = materialize_and_release(
        _align_documents(_fetch_excerpts(texts, requests), config)
    )
    window_passages = _find_repeated_window_passages(
        alignments.select("doc_id", F.inline("windows")), config.min_words
    )
    passages = materialize_and_release(
        alignments.select("doc_id", F.inline("passages")).unionByName(window_passages)
    )

    hashed_docs = materialize_and_release(
        _with_word_hashes(
            texts, _find_uncovered_seed_occurrences(shared_seeds, passages, config)
        )
    )
    requests = materialize_and_release(
        _build_excerpt_requests(
            _group_seeds_by_document(_find_source_anchors(hashed_docs, config)),
            plan_partner_requests,
            config,
        )
    )
    partner_passages = _align_documents(
        _fetch_excerpts(texts, requests), config
    ).select("doc_id", F.inline("passages"))
    return _remove_nested_passages(passages.unionByName(partner_passages))


def remove_passages(
    docs: DataFrame,
    passages: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the given passages and their trailing whitespace from the texts, preserving all rows and columns.

    The first occurrence of each passage is retained. Texts without passages, including nulls, are unchanged.
    """

    def clean_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        for batch in batches:
            yield [
                [
                    row and _remove_spans(row["text"], row["spans"])
                    for row in batch.to_pylist()
                ]
            ]

    key_col, spans_col, cleaned_col = (temp_column_name() for _ in range(3))
    spans_by_doc = passages.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.array("start", "end")))
    )
    joined = docs.join(
        spans_by_doc.toDF(key_col, spans_col),
        F.col(id_column) == F.col(key_col),
        "left",
    )
    batch_input = F.when(
        F.col(spans_col).isNotNull(),
        F.struct(
            sanitize_text(text_column).alias("text"), F.col(spans_col).alias("spans")
        ),
    )
    cleaned = add_batch_columns(
        joined, batch_input, clean_partition, f"{cleaned_col} string"
    )
    return cleaned.withColumn(text_column, F.coalesce(cleaned_col, text_column)).drop(
        key_col, spans_col, cleaned_col
    )


def _group_seeds_by_document(seeds: DataFrame) -> DataFrame:
    """Collect each document's rows into a `seeds` array, sorted by the remaining columns."""
    return seeds.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct(*seeds.drop("doc_id").columns))).alias(
            "seeds"
        )
    )


def _build_excerpt_requests(
    shared_seeds: DataFrame,
    planner: Callable[..., Iterator[ExcerptRequest]],
    config: PassageConfig,
) -> DataFrame:
    """Convert each document's anchors into excerpt requests using `planner`."""

    def build_requests(batch: pa.RecordBatch) -> Iterator[ColumnArrays]:
        requests = []
        for doc_id, seeds in zip(
            batch["doc_id"].to_pylist(), batch["seeds"], strict=True
        ):
            fields = (
                seeds.values.field(name).to_numpy(False).tolist()
                for name in SharedSeed._fields
            )
            requests += [
                (doc_id, *request)
                for request in planner(doc_id, list(map(SharedSeed, *fields)), config)
            ]
        if requests:
            yield list(zip(*requests, strict=True))

    return map_batches(shared_seeds, build_requests, f"doc_id long, {_REQUEST_SCHEMA}")


def _fetch_excerpts(texts: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the hashed `words` to each request, salting heavily requested documents to bound the group size."""
    num_salts = F.ceil(F.sum(F.col("end") - F.col("start")) / _WORDS_PER_FETCH).alias(
        "salts"
    )
    salted_requests = (
        with_group_aggregates(requests, "holder", [num_salts], spread_by=["doc_id"])
        .groupBy(
            "holder", F.pmod(F.xxhash64("doc_id", "part"), F.col("salts")).alias("salt")
        )
        .agg(
            F.collect_list(F.struct("doc_id", "part", "start", "end", "anchors")).alias(
                "requests"
            )
        )
    )

    def extract_excerpts(batch: pa.RecordBatch) -> Iterator[ColumnArrays]:
        words = split_words(batch["text"])
        hashes = words.hashes().astype(np.int32)
        flat_requests = batch["requests"].flatten()
        rows = batch["requests"].value_parent_indices().to_numpy()
        doc_ids, parts, starts, ends, anchors = flat_requests.flatten()
        lengths = np.minimum(ends.to_numpy(), words.counts[rows]) - starts.to_numpy()
        excerpts = hashes[
            concat_ranges(words.offsets[rows] + starts.to_numpy(), lengths)
        ]
        holder_ids = batch["holder"].take(rows)
        yield [
            doc_ids,
            parts,
            holder_ids,
            starts,
            anchors,
            pa.ListArray.from_arrays(running_total(lengths), excerpts),
        ]

    requested_texts, _ = split_by_key_filter(
        texts.withColumnRenamed("doc_id", "holder"), requests.select("holder")
    )
    requests_with_text = salted_requests.join(requested_texts, "holder")
    schema = "doc_id long, part int, holder long, start int, anchors array<int>, words array<int>"
    return map_batches(requests_with_text, extract_excerpts, schema)


def _align_documents(excerpts: DataFrame, config: PassageConfig) -> DataFrame:
    """Return each document's aligned `passages` and the `windows` that still need to be compared by hash."""

    def align_batch(batch: pa.RecordBatch, doc_slices: list[slice]) -> Iterator[tuple]:
        doc_ids, holder_ids, starts = (
            batch[name].to_numpy().tolist() for name in ("doc_id", "holder", "start")
        )
        batch_excerpts = list(
            map(
                Excerpt,
                holder_ids,
                starts,
                _to_numpy_arrays(batch["anchors"]),
                _to_numpy_arrays(batch["words"]),
            )
        )
        for rows in doc_slices:
            doc_id = doc_ids[rows.start]
            passages, windows = compare_excerpts(doc_id, batch_excerpts[rows], config)
            if passages or windows:
                yield doc_id, passages, windows

    schema = f"doc_id long, passages array<struct<{_PASSAGE_SCHEMA}>>, windows array<struct<{_WINDOW_SCHEMA}>>"
    return map_groups(excerpts, ["doc_id"], ["part"], align_batch, schema)


def _to_numpy_arrays(list_array: pa.ListArray) -> list[np.ndarray]:
    values = list_array.values.to_numpy()
    return [
        values[start:end]
        for start, end in pairwise(list_array.offsets.to_numpy().tolist())
    ]


def _find_repeated_window_passages(windows: DataFrame, window_size: int) -> DataFrame:
    """Merge consecutive uncovered windows into passages when they first occur in the same earlier document."""
    aggregates = [
        first_occurrence(),
        F.max(F.when(~F.col("covered"), F.col("doc_id"))).alias("last_open_id"),
    ]
    shared_windows = with_group_aggregates(
        windows,
        "hash",
        aggregates,
        spread_by=["doc_id"],
        where="first.doc_id < last_open_id",
    )
    duplicates = shared_windows.filter("NOT covered AND first.doc_id < doc_id")
    window_spec = Window.partitionBy("doc_id", "first.doc_id").orderBy("position")
    runs = duplicates.withColumn(
        "run", F.col("position") - F.row_number().over(window_spec)
    )
    return (
        runs.groupBy("doc_id", F.col("first.doc_id").alias("source_doc_id"), "run")
        .agg(
            F.min("position").alias("start"),
            (F.max("position") + window_size).alias("end"),
            F.min("first.position").alias("source_start"),
            (F.max("first.position") + window_size).alias("source_end"),
            F.lit(0).alias("n_edits"),
        )
        .drop("run")
    )


def _find_uncovered_seed_occurrences(
    shared_seeds: DataFrame, passages: DataFrame, config: PassageConfig
) -> DataFrame:
    """Return uncovered (`is_open`) seed occurrences and their candidate sources, with each seed's tile grid size."""

    def flag_uncovered_seeds(batch: pa.RecordBatch) -> Iterator[ColumnArrays]:
        seeds = batch["seeds"].flatten()
        offsets = running_total(batch["seeds"].value_lengths().to_numpy())
        doc_ids = batch["doc_id"].to_numpy()[offsets_to_text_indices(offsets)]
        positions = seeds.field("position").to_numpy()
        is_repeat = seeds.field("source").to_numpy() < doc_ids
        is_uncovered = np.zeros(len(seeds), bool)
        for rows, spans in zip(
            map(slice, offsets, offsets[1:]), batch["spans"].to_pylist(), strict=True
        ):
            if (
                len(repeat_positions := positions[rows][is_repeat[rows]])
                >= config.fewest_seeds
            ):
                is_uncovered[
                    rows.start
                    + np.searchsorted(
                        positions[rows],
                        find_uncovered_seeds(repeat_positions, spans or [], config),
                    )
                ] = True
        # Restart long runs every `min_words` positions, because a context window covers only part of a run.
        continues_run = (
            is_uncovered[:-1]
            & (np.diff(positions) == 1)
            & (np.diff(doc_ids) == 0)
            & (positions[1:] % config.min_words > 0)
        )
        source_fields = seeds.field("source"), seeds.field("source_position")
        yield [
            doc_ids,
            positions,
            *source_fields,
            is_uncovered,
            np.append(False, continues_run),
        ]

    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    schema = "doc_id long, position int, source long, source_position int, is_open boolean, continues boolean"
    flagged = materialize_and_release(
        map_batches(
            shared_seeds.join(spans, "doc_id", "left"), flag_uncovered_seeds, schema
        )
    )
    seed_key = F.xxhash64("source", "source_position").alias("seed")
    occurrences = flagged.select("doc_id", "position", seed_key, "is_open", "continues")
    candidates, _ = split_by_key_filter(
        occurrences, occurrences.filter("is_open").select("seed")
    )
    counts = {"tile_rows": F.count_if("is_open"), "tile_columns": F.count("*")}
    grid_dims = [
        F.ceil(count / _TILE_SIDE).cast("int").alias(name)
        for name, count in counts.items()
    ]
    last_uncovered_id = F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias(
        "last_open_id"
    )
    with_grid = with_group_aggregates(
        candidates,
        "seed",
        [*grid_dims, last_uncovered_id],
        spread_by=["doc_id"],
        where="tile_rows > 0",
    )
    return materialize_and_release(
        with_grid.filter("is_open OR doc_id < last_open_id").select(
            *candidates.columns, *counts
        )
    )


def _with_word_hashes(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Group occurrences by document as `seeds` and add `words`, the 16-bit word hashes used to extract contexts."""

    def hash_words(batch: pa.RecordBatch) -> Iterator[ColumnArrays]:
        words = split_words(batch["text"])
        hashes = (words.hashes() % 0xFFFF + 1).astype(np.uint16)
        yield [
            batch["doc_id"],
            batch["seeds"],
            [hashes[start:end].tobytes() for start, end in pairwise(words.offsets)],
        ]

    seeds, (candidate_texts, _) = _group_seeds_by_document(
        occurrences
    ), split_by_key_filter(texts, occurrences.select("doc_id"))
    schema = f"doc_id long, seeds array<struct<{_OCCURRENCE_SCHEMA}>>, words binary"
    return map_batches(seeds.join(candidate_texts, "doc_id"), hash_words, schema)


def _find_source_anchors(hashed_docs: DataFrame, config: PassageConfig) -> DataFrame:
    """Return anchors linking uncovered seeds to earlier occurrences that yield a duplicate passage."""

    def add_tile_count(acc: Column, seed: Column) -> Column:
        return (
            acc
            + seed["tile_rows"]
            + F.when(seed["is_open"], seed["tile_columns"] - 1).otherwise(0)
        )

    contexts_per_doc = F.aggregate("seeds", F.lit(0).cast("long"), add_tile_count)
    num_contexts, num_words = hashed_docs.agg(
        F.sum(contexts_per_doc), F.sum(F.length("words") / 2)
    ).first()
    wave_bytes = max(_WAVE_BYTES_PER_WORD * (num_words or 0), _LEAST_WAVE_BYTES)
    num_waves = ceil((num_contexts or 1) * 2 * config.context_words / wave_bytes)
    anchors_by_wave = (
        _match_tiles(_build_wave_tiles(hashed_docs, wave, num_waves, config), config)
        for wave in range(num_waves)
    )
    return reduce(DataFrame.unionByName, map(materialize_and_release, anchors_by_wave))


def _build_wave_tiles(
    hashed_docs: DataFrame, wave: int, num_waves: int, config: PassageConfig
) -> DataFrame:
    """Return the occurrences in one wave's tiles, with their contexts. Each pair is compared in a single tile.

    A seed's tiles are assigned to waves round-robin by the sum of their row and column indices.
    """

    def extract_contexts(batch: pa.RecordBatch) -> Iterator[ColumnArrays]:
        padding = bytes(2 * config.reach)
        doc_hashes = batch["words"].to_pylist()
        padded = np.frombuffer(padding.join([b"", *doc_hashes, b""]), np.uint16)
        doc_starts = running_total(
            np.array([len(hashes) // 2 + config.reach for hashes in doc_hashes])
        )
        seeds = batch["seeds"].flatten()
        rows = batch["seeds"].value_parent_indices().to_numpy()
        for offset in range(0, len(seeds), _TILE_SIDE):
            chunk = seeds.slice(offset, _TILE_SIDE)
            chunk_rows = rows[offset : offset + _TILE_SIDE]
            context_starts = doc_starts[chunk_rows] + chunk.field("position").to_numpy()
            contexts = sliding_window_view(padded, config.context_words)[context_starts]
            yield [
                batch["doc_id"].take(chunk_rows),
                *chunk.flatten(),
                [context.tobytes() for context in contexts],
            ]

    def wave_offset(seed: Column) -> Column:
        return F.pmod(seed % num_waves + wave, F.lit(num_waves))

    def tile_indices_in_wave(size_col: str, other_index: Column) -> Column:
        first_index = F.pmod(
            wave_offset(F.col("seed")) - other_index, F.lit(num_waves)
        ).cast("int")
        return F.when(
            first_index < F.col(size_col),
            F.sequence(first_index, F.col(size_col) - 1, F.lit(num_waves)),
        ).otherwise(F.array())

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    wave_seeds = F.filter(
        "seeds",
        lambda seed: wave_offset(seed["seed"])
        < seed["tile_rows"] + seed["tile_columns"] - 1,
    )
    schema = f"doc_id long, {_OCCURRENCE_SCHEMA}, context binary"
    occurrences = map_batches(
        hashed_docs.withColumn("seeds", wave_seeds).filter("size(seeds) > 0"),
        extract_contexts,
        schema,
    )

    row, column = (
        F.pmod(F.hash("doc_id", "position"), F.col(size_col))
        for size_col in ("tile_rows", "tile_columns")
    )
    column_tiles = F.transform(
        tile_indices_in_wave("tile_rows", column), lambda i: make_tile(i, column)
    )
    other_columns = F.filter(
        tile_indices_in_wave("tile_columns", row),
        lambda j: F.col("is_open") & (j != column),
    )
    tiled = occurrences.select(
        "*",
        F.inline(
            F.concat(
                column_tiles, F.transform(other_columns, lambda j: make_tile(row, j))
            )
        ),
    )
    role_flags = {
        "seeks": F.col("is_open") & (F.col("row") == row),
        "offers": F.col("column") == column,
    }
    return tiled.withColumns(role_flags).drop("is_open", "tile_rows", "tile_columns")


def _match_tiles(tiled: DataFrame, config: PassageConfig) -> DataFrame:
    def match_batch(batch: pa.RecordBatch, tile_slices: list[slice]) -> Iterator[tuple]:
        column_names = "doc_id", "position", "seeks", "offers", "continues"
        doc_ids, positions, is_query, is_source, continues_run = (
            batch[name].to_numpy(False) for name in column_names
        )
        context_bytes = batch["context"].to_numpy(False)
        contexts = np.frombuffer(b"".join(context_bytes), np.uint16).reshape(
            len(batch), -1
        )

        def iter_candidate_pairs() -> Iterator[np.ndarray]:
            for tile in tile_slices:
                queries, sources = (
                    tile.start + np.flatnonzero(mask[tile])
                    for mask in (is_query, is_source)
                )
                first_by_context = dict(
                    zip(
                        context_bytes[sources[::-1]],
                        sources[::-1].tolist(),
                        strict=True,
                    )
                )
                sources = np.sort(np.fromiter(first_by_context.values(), int))
                for group in find_candidate_groups(
                    contexts, continues_run, queries, sources, config
                ):
                    yield from generate_candidate_pairs(
                        contexts, doc_ids, *group, config
                    )

        for query, source in select_best_sources(
            contexts, continues_run, iter_candidate_pairs(), config
        ).items():
            yield doc_ids[query], positions[query], doc_ids[source], positions[
                source
            ], True

    return map_groups(
        tiled,
        ["seed", "row", "column"],
        ["doc_id", "position"],
        match_batch,
        ANCHOR_SCHEMA,
    )


def _remove_nested_passages(passages: DataFrame) -> DataFrame:
    def drop_nested(batch: pa.RecordBatch, doc_slices: list[slice]) -> Iterator[tuple]:
        doc_ids = batch["doc_id"].to_pylist()
        batch_passages = list(
            map(Passage, *(batch[name].to_pylist() for name in Passage._fields))
        )
        for rows in doc_slices:
            yield from (
                (doc_ids[rows.start], *passage)
                for passage in drop_nested_passages(batch_passages[rows])
            )

    return map_groups(
        passages, ["doc_id"], [], drop_nested, f"doc_id long, {_PASSAGE_SCHEMA}"
    )


def _remove_spans(text: str, spans: list[list[int]]) -> str:
    word_starts = [word.start() for word in _WORD_PATTERN.finditer(text)] + [len(text)]
    parts, cursor = [], 0
    for start, end in spans:
        parts.append(text[cursor : word_starts[min(start, len(word_starts) - 1)]])
        cursor = max(cursor, word_starts[min(end, len(word_starts) - 1)])
    return "".join([*parts, text[cursor:]])
