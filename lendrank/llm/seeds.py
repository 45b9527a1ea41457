"""Find the seeds (n-gram hashes) shared by multiple documents, and the first occurrence of each.

There is one seed per word, and most are unique. Seeds are therefore shuffled once, as packed binary blocks, into
buckets of bounded size, and only shared seeds are expanded into rows. A seed that is *frequent* within a batch (a hot
key) could skew its bucket, so its occurrences are partitioned by document instead and matched to the first occurrence
with a salted join.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.llm.batches import ColumnArrays, map_batches
from lendrank.llm.chaining import winnow
from lendrank.llm.excerpts import PassageConfig
from lendrank.llm.skew import with_group_aggregates
from lendrank.llm.words import (
    ngram_hashes,
    running_total,
    mix_bits,
    split_words,
    offsets_to_text_indices,
)
from lendrank.sources.scratch import materialize_and_release

ANCHOR_SCHEMA = (
    "doc_id long, position int, source long, source_position int, crowded boolean"
)

_TEXT_BYTES_PER_BUCKET = 4 << 20
_MAX_OCCURRENCES_PER_BATCH = 16
_OCCURRENCE_DTYPE = np.dtype(
    [("seed", "<i8"), ("doc_id", "<i8"), ("position", "<i4"), ("frequent", "?")]
)


def find_shared_seeds(texts: DataFrame, config: PassageConfig) -> DataFrame:
    """Return an `ANCHOR_SCHEMA` row for each occurrence of a seed shared by multiple documents.

    Each row points to the seed's first occurrence, which identifies the seed.
    """
    (text_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    num_buckets = max(
        ceil((text_bytes or 0) / _TEXT_BYTES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    by_bucket = (
        _blocks(texts, num_buckets, config)
        .repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
    )
    matched = materialize_and_release(
        by_bucket.applyInArrow(
            _match_bucket, f"{ANCHOR_SCHEMA}, seed long, frequent boolean"
        )
    )
    frequent_seeds = matched.filter("frequent").select("seed", "doc_id", "position")
    return (
        matched.filter("NOT frequent")
        .drop("seed", "frequent")
        .unionByName(_match_by_join(frequent_seeds))
    )


def first_occurrence() -> Column:
    """Return an aggregate expression for the minimum (`doc_id`, `position`) struct, aliased as `first`."""
    return F.min(F.struct("doc_id", "position")).alias("first")


def _blocks(texts: DataFrame, num_buckets: int, config: PassageConfig) -> DataFrame:
    def build_blocks(batch: pa.RecordBatch) -> Iterator[ColumnArrays]:
        occurrences = _extract_seed_occurrences(batch, config)
        _, first_indices, group_ids, counts = np.unique_all(occurrences["seed"])
        occurrences["frequent"] = route_by_doc = (
            counts[group_ids] > _MAX_OCCURRENCES_PER_BATCH
        )
        # Send one occurrence to the seed's own bucket so that occurrences from other batches also go through the join.
        route_by_doc[first_indices] = False
        bucket_ids = (
            mix_bits(
                np.where(route_by_doc, occurrences["doc_id"], occurrences["seed"]).view(
                    np.uint64
                )
            )
            % num_buckets
        )
        nonempty_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
        blocks = np.split(
            occurrences.take(np.argsort(bucket_ids, kind="stable")),
            bucket_sizes.cumsum(),
        )[:-1]
        yield [
            nonempty_buckets.astype(np.int32),
            list(map(_serialize_occurrences, blocks)),
        ]

    return map_batches(texts, build_blocks, "bucket int, block binary")


def _extract_seed_occurrences(
    batch: pa.RecordBatch, config: PassageConfig
) -> np.ndarray:
    words = split_words(batch["text"])
    hashes, offsets = ngram_hashes(words.hashes(), words.offsets, config.seed_words)
    seed_indices = winnow(hashes, offsets, config.seed_window)
    row_indices = offsets_to_text_indices(offsets)[seed_indices]
    occurrences = np.zeros(len(seed_indices), _OCCURRENCE_DTYPE)
    occurrences["seed"] = hashes[seed_indices].view(np.int64)
    occurrences["doc_id"], occurrences["position"] = (
        batch["doc_id"].to_numpy()[row_indices],
        seed_indices - offsets[row_indices],
    )
    return occurrences


def _serialize_occurrences(occurrences: np.ndarray) -> bytes:
    """Serialize as byte planes (all first bytes, then all second bytes, etc.) so the shuffle can compress ids and positions."""
    return (
        occurrences.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize).T.tobytes()
    )


def _deserialize_occurrences(blocks: list[bytes]) -> np.ndarray:
    byte_planes = np.hstack(
        [
            np.frombuffer(block, np.uint8).reshape(_OCCURRENCE_DTYPE.itemsize, -1)
            for block in blocks
        ]
    )
    return np.frombuffer(byte_planes.T.tobytes(), _OCCURRENCE_DTYPE)


def _match_bucket(blocks: pa.Table) -> pa.Table:
    """Return the anchors for a bucket's shared seeds, plus all of its occurrences of `frequent` seeds.

    The anchor columns are not valid on `frequent` rows. Only those rows keep their `seed`, since hashes do not compress.
    """
    occurrences = _deserialize_occurrences(blocks["block"].to_pylist())
    _, group_ids, counts = np.unique(
        occurrences["seed"], return_inverse=True, return_counts=True
    )
    occurrences = occurrences[(counts[group_ids] > 1) | occurrences["frequent"]]
    occurrences = occurrences.take(
        np.lexsort(
            [occurrences["position"], occurrences["doc_id"], occurrences["seed"]]
        )
    )

    _, group_ids, counts = np.unique(
        occurrences["seed"], return_inverse=True, return_counts=True
    )
    group_offsets = running_total(counts)
    first = occurrences.take(group_offsets[group_ids])
    last_doc_id = occurrences["doc_id"][group_offsets[group_ids + 1] - 1]
    is_frequent = np.isin(group_ids, group_ids[occurrences["frequent"]])
    anchors = {
        "doc_id": occurrences["doc_id"],
        "position": occurrences["position"],
        "source": first["doc_id"],
        "source_position": first["position"],
        "crowded": counts[group_ids] > 2,
        "seed": np.where(is_frequent, occurrences["seed"], 0),
        "frequent": is_frequent,
    }
    keep_mask = is_frequent | (first["doc_id"] < last_doc_id)
    return pa.table({name: values[keep_mask] for name, values in anchors.items()})


def _match_by_join(seeds: DataFrame) -> DataFrame:
    aggregates = [
        first_occurrence(),
        F.max("doc_id").alias("last_id"),
        (F.count("*") > 2).alias("crowded"),
    ]
    shared_seeds = with_group_aggregates(
        seeds, "seed", aggregates, spread_by=["doc_id"], where="first.doc_id < last_id"
    )
    source_columns = (
        F.col("first.doc_id").alias("source"),
        F.col("first.position").alias("source_position"),
    )
    return shared_seeds.select("doc_id", "position", *source_columns, "crowded")
