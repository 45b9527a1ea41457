"""Similarity self-join of a corpus on the Jaccard similarity of word n-grams, using MinHash LSH.

1. Band hashes are computed for every text, and texts with identical words are deduplicated to one *original*.
2. Originals are shuffled by band hash. Those that share a bucket are *candidates*; the rest need no comparison.
3. Related candidates are grouped into *blocks*, and each block is hash-partitioned into *cells* of bounded size.
4. A text is replicated to the cells of every block in which it has a candidate. Each pair of cells is a *tile*, whose
   full n-gram sets are compared with a matrix product.

Candidate pairs are never materialized as rows, no bucket is capped, and no task holds more than two cells.

Tile cost is still quadratic for a very large group of near-duplicates, so its texts are first compared with its most
representative text, the *centre*. Those similar enough form a *core*, a block whose internal links need no tiles.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendrank.llm.batches import ColumnArrays, add_batch_columns, map_groups
from lendrank.llm.components import connected_components
from lendrank.llm.corpus import select_texts_by_id, deduplicate_by_id, sanitize_text
from lendrank.llm.minhash import choose_banding, compute_shingle_hashes
from lendrank.llm.skew import SaltedDataFrame, with_group_aggregates
from lendrank.llm.tiles import TileLinks, jaccard, jaccard_matrix, build_shingle_sets
from lendrank.llm.words import running_total
from lendrank.operators.joins import lookup_join, salted_join
from lendrank.session import get_shuffle_partitions
from lendrank.sources.scratch import materialize

# Below this many texts, the overhead of building a tile exceeds the cost of comparing it.
_SMALL_CELL_TEXTS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts are linked if their lower-cased `ngram_words`-gram sets have a similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and a more similar pair almost always.
    A cell holds at most about `cell_shingles` shingles and `cell_texts` texts, or fewer if that would exceed
    one task's share of all candidates. Cores are only built for band buckets larger than `crowd_texts`, where the
    savings outweigh the overhead. These three sizes only affect how the work is partitioned.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    cell_shingles: int = 400_000
    cell_texts: int = 800
    crowd_texts: int = 1_000


class JaccardJoin:
    """Find near-duplicate links within a DataFrame of documents.

    A text shorter than one n-gram is treated as a single n-gram. A text that is null or has no words matches nothing.
    Rows with a null id are excluded, rows are deduplicated by id, and other columns are ignored.
    Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        self.similarity = similarity
        self._texts = select_texts_by_id(docs, id_column, text_column)
        self._sketches = SaltedDataFrame(
            materialize(_compute_signatures(self._texts, similarity)),
            spread_by=["doc_id"],
        )
        aggregates = [
            F.min("doc_id").alias("original_id"),
            F.count("*").alias("copies"),
        ]
        duplicate_groups = self._sketches.summarize(
            ["digest", "n_shingles", "bands"], aggregates
        )
        self._originals = materialize(duplicate_groups.filter("n_shingles > 0"))

    def membership(self) -> DataFrame:
        """Return each `doc_id` with its `original_id` (the smallest id with identical words) and the number of `copies`."""
        return self._sketches.join(self._originals, "digest", "left").select(
            "doc_id",
            F.coalesce("original_id", "doc_id").alias("original_id"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )

    def pairs(self) -> DataFrame:
        """Return every linked pair of originals, with `left_id` < `right_id`, and its `jaccard` similarity."""
        return self._verify(
            self._blocks(),
            TileLinks.as_pairs,
            "left_id long, right_id long, jaccard double",
        )

    def classes(self) -> DataFrame:
        """Return each `doc_id` with its `class_id` and `n_links`.

        A class is a connected component, identified by its smallest id. `n_links` counts directly linked documents,
        including exact duplicates. Tiles emit only counts and a spanning forest, avoiding one row per link in dense groups.
        """
        # By the triangle inequality, all texts within half the maximum Jaccard distance of a centre are linked pairwise.
        return self._classes(core_similarity=(1 + self.similarity.threshold) / 2)

    def class_ids(self) -> DataFrame:
        """Return `classes` without `n_links`, which allows a core to include every text linked to its centre."""
        return self._classes(core_similarity=self.similarity.threshold).drop("n_links")

    def _classes(self, core_similarity: float) -> DataFrame:
        blocks = self._blocks(core_similarity)
        tile_edges = self._verify(
            blocks, TileLinks.as_forest, "original_id long, root long, n_links long"
        )
        core_edges = blocks.dropna(subset="centre").select(
            "doc_id", "centre", F.col("block_copies") - F.col("copies")
        )
        edges = materialize(tile_edges.union(core_edges))
        roots = connected_components(
            edges.select("original_id", "root")
        ).withColumnRenamed("node", "original_id")
        link_stats = (
            edges.unionByName(roots, allowMissingColumns=True)
            .groupBy("original_id")
            .agg(F.min("root").alias("root"), F.sum("n_links").alias("n_links"))
        )
        originals_with_stats = self._originals.join(link_stats, "original_id", "left")
        return self._sketches.join(originals_with_stats, "digest", "left").select(
            "doc_id",
            F.least("root", "original_id", "doc_id").alias("class_id"),
            (
                F.coalesce(F.col("copies") - 1, F.lit(0))
                + F.coalesce("n_links", F.lit(0))
            ).alias("n_links"),
        )

    @cached_property
    def _candidates(self) -> DataFrame:
        """One row per candidate, with `doc_id`, `copies`, `n_shingles` and its shared `bands`.

        `home` is the default block key: the smallest id hash in its buckets, which most of its candidates share.
        `popularity` is the total size of its buckets, and estimates its similarity to all other texts.
        """
        originals = self._originals.withColumnRenamed("original_id", "doc_id")
        band_entries = originals.select("doc_id", F.explode("bands").alias("band"))
        bucket_aggs = [
            F.min(F.xxhash64("doc_id")).alias("first"),
            F.count("*").alias("members"),
        ]
        collisions = with_group_aggregates(
            band_entries, "band", bucket_aggs, spread_by=["doc_id"], where="members > 1"
        )
        candidates = collisions.groupBy("doc_id").agg(
            F.collect_list("band").alias("bands"),
            F.min("first").alias("home"),
            F.sum("members").alias("popularity"),
            (F.max("members") > self.similarity.crowd_texts).alias("in_crowd"),
        )
        return materialize(
            candidates.join(
                originals.select("doc_id", "copies", "n_shingles"), "doc_id"
            )
        )

    @cached_property
    def _candidate_texts(self) -> DataFrame:
        return materialize(
            lookup_join(
                self._texts,
                self._candidates.select("doc_id"),
                ["doc_id"],
                how="left_semi",
            )
        )

    def _blocks(self, core_similarity: float | None = None) -> DataFrame:
        """Assign each candidate a `block`, with the block's `cells` and `block_copies` counts and, for cores, its `centre`."""
        candidates = self._candidates
        num_candidates, has_hot_bucket = candidates.agg(
            F.count("*"), F.bool_or("in_crowd")
        ).first()
        if has_hot_bucket and core_similarity is not None:
            members = candidates.join(
                self._cores(candidates.filter("in_crowd"), core_similarity),
                "doc_id",
                "left",
            )
        else:
            members = candidates.withColumn("centre", F.lit(None).cast("long"))
        block_key = F.when(F.col("centre").isNull(), F.col("home")).otherwise(
            F.xxhash64("centre", F.lit("core"))
        )

        texts_per_task = num_candidates // get_shuffle_partitions(
            candidates.sparkSession
        )
        texts_per_cell = min(
            max(texts_per_task, _SMALL_CELL_TEXTS), self.similarity.cell_texts
        )
        num_cells = F.ceil(
            F.greatest(
                F.sum("n_shingles") / self.similarity.cell_shingles,
                F.count("*") / texts_per_cell,
            )
        )
        block_aggs = [num_cells.alias("cells"), F.sum("copies").alias("block_copies")]
        return materialize(
            with_group_aggregates(
                members.withColumn("block", block_key),
                "block",
                block_aggs,
                spread_by=["doc_id"],
            )
        )

    def _cores(self, hot_candidates: DataFrame, core_similarity: float) -> DataFrame:
        """Return each `doc_id` with its `centre` (its highest-`popularity` candidate) if the pair meets `core_similarity`."""
        ngram_size = self.similarity.ngram_words

        def compare_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
            for batch in batches:
                shingle_sets = build_shingle_sets(batch.flatten(), ngram_size)
                yield [list(map(jaccard, shingle_sets[0::2], shingle_sets[1::2]))]

        band_entries = hot_candidates.select(
            "doc_id", "popularity", F.explode("bands").alias("band")
        )
        top_candidate = F.max(F.struct("popularity", "doc_id")).alias("favourite")
        by_bucket = with_group_aggregates(
            band_entries, "band", [top_candidate], spread_by=["doc_id"]
        )
        doc_centres = materialize(
            by_bucket.groupBy("doc_id").agg(
                F.max("favourite")["doc_id"].alias("centre")
            )
        )
        centre_texts = self._candidate_texts.toDF("centre", "centre_text")
        text_pairs = salted_join(doc_centres, centre_texts, ["centre"], "doc_id").join(
            self._candidate_texts, "doc_id"
        )
        scored_pairs = add_batch_columns(
            text_pairs,
            F.array("text", "centre_text"),
            compare_partition,
            "jaccard double",
        )
        return materialize(
            scored_pairs.filter(F.col("jaccard") >= core_similarity).select(
                "doc_id", "centre"
            )
        )

    def _verify(
        self,
        blocks: DataFrame,
        to_rows: Callable[[TileLinks], Iterator[tuple]],
        schema: str,
    ) -> DataFrame:
        ngram_size = self.similarity.ngram_words
        threshold = self.similarity.threshold

        def verify_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[tuple]:
            shingle_sets = build_shingle_sets(batch["text"], ngram_size)
            ids, copies, cells, low_cells, high_cells = (
                batch[name].to_numpy()
                for name in ("doc_id", "copies", "cell", "low_cell", "high_cell")
            )
            for tile in tiles:
                low_rows, high_rows = (
                    np.flatnonzero(cells[tile] == side[tile])
                    for side in (low_cells, high_cells)
                )
                scores = jaccard_matrix(shingle_sets[tile], low_rows, high_rows)
                is_same_cell = low_cells[tile.start] == high_cells[tile.start]
                left, right = np.nonzero(
                    (np.triu(scores, 1) if is_same_cell else scores) >= threshold
                )
                yield from to_rows(
                    TileLinks(
                        ids[tile],
                        copies[tile],
                        low_rows[left],
                        high_rows[right],
                        scores[left, right],
                    )
                )

        replicated = (
            _with_candidate_blocks(blocks)
            .join(self._candidate_texts, "doc_id")
            .withColumn("host", F.explode("hosts"))
        )
        target_cell = _cell_id(F.col("host.block"), F.col("number"))
        tile_rows = replicated.withColumn(
            "number", F.explode(F.sequence(F.lit(0), F.col("host.cells") - 1))
        ).select(
            F.least("cell", target_cell).alias("low_cell"),
            F.greatest("cell", target_cell).alias("high_cell"),
            *("cell", "doc_id", "copies", "text"),
        )
        return map_groups(
            tile_rows, ["low_cell", "high_cell"], ["doc_id"], verify_tiles, schema
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate class. All columns and all null-id rows are preserved."""
    classes = JaccardJoin(docs, similarity, id_column, text_column).class_ids()
    duplicate_ids = classes.filter("doc_id != class_id").select(
        F.col("doc_id").alias(id_column)
    )
    deduplicated = lookup_join(
        deduplicate_by_id(docs, id_column, sanitize_text(text_column)),
        duplicate_ids,
        [id_column],
        how="left_anti",
    )
    return docs.filter(F.col(id_column).isNull()).unionByName(deduplicated)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, `n_shingles`, the LSH `bands`, and a 128-bit `digest` of each text's words."""
    banding = choose_banding(
        similarity.threshold, similarity.recall, similarity.max_hashes
    )

    def hash_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        for batch in batches:
            shingles, offsets = compute_shingle_hashes(batch, similarity.ngram_words)
            shingle_counts = np.diff(offsets)
            bands = banding.band_hashes(shingles, np.unique(offsets))
            yield [
                shingle_counts,
                pa.ListArray.from_arrays(
                    running_total(shingle_counts > 0) * banding.bands, bands.ravel()
                ),
                [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(offsets)
                ],
            ]

    schema = "n_shingles long, bands array<long>, digest binary"
    return add_batch_columns(texts, F.col("text"), hash_partition, schema).drop("text")


def _with_candidate_blocks(blocks: DataFrame) -> DataFrame:
    """Return `doc_id`, `copies`, `cell` and `hosts`: the blocks in which a text has a candidate, excluding its own core.

    Even a large bucket spans few blocks, because a member only gets a different `home` through a candidate whose hash is
    smaller than every hash in the bucket.
    """
    band_entries = blocks.withColumn("band", F.explode("bands"))
    bucket_blocks = F.collect_set(F.struct("block", "cells")).alias("hosts")
    cell = _cell_id(F.col("block"), F.pmod(F.xxhash64("doc_id"), F.col("cells")))
    return (
        with_group_aggregates(
            band_entries, "band", [bucket_blocks], spread_by=["doc_id"]
        )
        .withColumn("host", F.explode("hosts"))
        .filter("centre IS NULL OR host.block != block")
        .groupBy("doc_id", "copies", cell.alias("cell"))
        .agg(F.collect_set("host").alias("hosts"))
    )


def _cell_id(block: Column, cell_index: Column) -> Column:
    return F.xxhash64(block, cell_index.cast("long"))
