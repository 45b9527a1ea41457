"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Rows are hash-partitioned into shards by id, so duplicate vectors cannot cause skew, and every query block is searched
against every shard. Within a shard, a query retrieves all codes within its Hamming radius and reranks those rows by
exact cosine similarity.

The radius is the smallest that contains, with the requested confidence, any row closer than the current k-th best.
A narrow first pass over all shards sets the radius, and a second pass probes the remainder of it. Recall therefore
holds for both close and distant neighbours, and a larger table, whose neighbours are closer, has a smaller fraction
of its rows probed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lendrank.errors import SettingsError
from lendrank.llm.batches import ColumnArrays, add_batch_columns
from lendrank.llm.binary_codes import (
    MAX_BITS,
    MultiIndex,
    Quantizer,
    fit_quantizer,
    max_angles_by_radius,
)
from lendrank.llm.corpus import deduplicate_by_id
from lendrank.session import get_shuffle_partitions
from lendrank.sources.scratch import materialize

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "radius": pa.int64(),
    }
)
# Numbers of bit flips per substring probed by each pass.
_NARROW_PASS = range(2)
_WIDE_PASS = range(2, MAX_BITS + 1)


@dataclass(frozen=True)
class IndexConfig:
    """Sampling and partitioning settings. The quantizer's rotation is fitted on at most `sample_rows` rows.

    Each task holds one index shard and one query block, each limited to roughly `task_values` vector components.
    """

    sample_rows: int = 10_000
    task_values: int = 4 << 20
    min_shards: int = 8


@dataclass(frozen=True)
class HashIndex:
    """Index of all valid rows as `vec_id`, `vector` and `code`, with the quantizer that produced the codes."""

    rows: DataFrame
    row_count: int
    quantizer: Quantizer
    layout: IndexConfig

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.9,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        skip_own_id: bool = True,
    ) -> DataFrame:
        """Return each query's approximate top k as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

        Ties are broken by the smaller id, and a query with fewer than k candidates returns all of them. Queries are
        filtered and deduplicated as in `build_index`. A `confidence` of 1 scans every row, making the search exact.
        """
        if k < 1:
            raise SettingsError("Ask for at least one neighbour.")
        params = _Goal(self.quantizer, k, confidence, skip_own_id)
        valid_df = _select_valid_vectors(queries, id_column, vector_column).filter(
            F.size("vector") == self.quantizer.dimension
        )
        queries = materialize(_with_binary_codes(valid_df, self.quantizer))
        n_blocks = self._parts_for(queries.count())

        narrow_hits_df = self._probe(
            queries.withColumn("radius", F.lit(MAX_BITS)),
            n_blocks,
            params,
            _NARROW_PASS,
        )
        narrow_hits_df = materialize(_top_k_hits(narrow_hits_df, k).drop("rank"))
        radii_df = (
            narrow_hits_df.groupBy("query_id")
            .agg(F.when(F.count("*") == k, F.max("radius")))
            .toDF("vec_id", "radius")
        )
        bounded_queries_df = queries.join(radii_df, "vec_id", "left").fillna(
            MAX_BITS, ["radius"]
        )
        wide_hits_df = self._probe(bounded_queries_df, n_blocks, params, _WIDE_PASS)
        return _top_k_hits(narrow_hits_df.unionByName(wide_hits_df), k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _probe(
        self, queries: DataFrame, n_blocks: int, params: "_Goal", flips: range
    ) -> DataFrame:
        """Run one search pass and return the top hits per query from each shard."""
        n_shards = max(self.layout.min_shards, self._parts_for(self.row_count))

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return (
                _ShardSearch(block, shard, params).run(flips)
                if len(block) and len(shard)
                else _HITS_SCHEMA.empty_table()
            )

        def group_by_task(df: DataFrame, shard: Column, block: Column) -> GroupedData:
            # Set the partition count explicitly: Spark would coalesce by byte size, a poor proxy for compute cost here.
            n_partitions = min(
                2 * n_shards * n_blocks, get_shuffle_partitions(df.sparkSession)
            )
            keyed_df = df.withColumn("shard", shard).withColumn("block", block)
            return keyed_df.repartition(n_partitions, "shard", "block").groupBy(
                "shard", "block"
            )

        query_groups = group_by_task(
            queries, _explode_partition_ids(n_shards), _hash_partition_id(n_blocks)
        )
        index_groups = group_by_task(
            self.rows, _hash_partition_id(n_shards), _explode_partition_ids(n_blocks)
        )
        schema = "query_id long, vec_id long, score double, radius long"
        return query_groups.cogroup(index_groups).applyInArrow(search_shard, schema)

    def _parts_for(self, vector_count: int) -> int:
        return max(
            1,
            math.ceil(
                vector_count * self.quantizer.dimension / self.layout.task_values
            ),
        )


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    layout: IndexConfig = IndexConfig(),
) -> HashIndex:
    """Fit the quantizer and encode every valid row.

    Rows are dropped if their id is null, or if their vector is null, all zeros, has a null or non-finite component, or
    does not have the most common dimension. Rows are deduplicated by id, and other columns are ignored.
    An empty table produces an empty index.
    """
    valid_df = _select_valid_vectors(vectors, id_column, vector_column)
    length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, row_count = length_counts_df.orderBy(
        F.desc("count"), F.desc("length")
    ).first() or (1, 0)
    valid_df = valid_df.filter(F.size("vector") == dimension)

    sampled_df = valid_df.filter(
        _hash_partition_id(max(1, row_count // layout.sample_rows)) == 0
    )
    sample = (
        sampled_df.orderBy(F.xxhash64("vec_id"))
        .limit(layout.sample_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    quantizer = fit_quantizer(
        _l2_normalize(_to_scaled_matrix(sample))
        if len(sample)
        else np.zeros((0, dimension))
    )
    return HashIndex(
        materialize(_with_binary_codes(valid_df, quantizer)),
        row_count,
        quantizer,
        layout,
    )


def recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours found by the approximate search, or 1 if there are none."""
    joined_df = exact_df.join(
        approx_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    n_hits, n_expected = joined_df.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


@dataclass(frozen=True)
class _Goal:
    quantizer: Quantizer
    k: int
    confidence: float
    skip_own_id: bool


class _VectorBlock:
    """The ids, codes and vectors of an index shard or a query block, as NumPy arrays."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.codes = table["code"].to_numpy().view(np.uint64)
        self.vectors = _to_scaled_matrix(table["vector"].combine_chunks())
        self.norms = np.linalg.norm(self.vectors, axis=1)


class _ShardSearch:
    """Top-k search of one query block against one shard.

    Row q of `best`, `scores` and `reaches` holds the current top k for query q. For each hit, `reaches` stores the
    Hamming radius needed to retrieve any row at least as close.
    """

    def __init__(self, block: pa.Table, shard: pa.Table, params: _Goal):
        self.goal = params
        self.queries = _VectorBlock(block)
        self.rows = _VectorBlock(shard)
        self.radii = np.minimum(block["radius"].to_numpy(), params.quantizer.bits)
        self.angles_within = max_angles_by_radius(
            params.quantizer.bits, params.confidence
        )
        shape = (len(block), params.k)
        self.best = np.full(shape, -1)
        self.scores = np.full(shape, -np.inf)
        self.reaches = np.full(shape, MAX_BITS)

    def run(self, flips: range) -> pa.Table:
        index = MultiIndex(self.rows.codes, self.goal.quantizer.bits)
        for step in index.steps(flips):
            if step > self.radii.max():
                break
            for query_idx, row_idx in index.probe(self.queries.codes, self.radii, step):
                self._rerank(query_idx, row_idx)
        is_filled = self.best >= 0
        ids = [
            self.queries.ids[is_filled.nonzero()[0]],
            self.rows.ids[self.best[is_filled]],
        ]
        return pa.table(
            [*ids, self.scores[is_filled], self.reaches[is_filled]], schema=_HITS_SCHEMA
        )

    def _rerank(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        queries, rows = self.queries, self.rows
        dot_products = np.einsum(
            "ij,ij->i",
            queries.vectors.take(query_idx, axis=0),
            rows.vectors.take(row_idx, axis=0),
        )
        scores = dot_products / (queries.norms[query_idx] * rows.norms[row_idx])
        is_skipped = self.goal.skip_own_id & (
            queries.ids[query_idx] == rows.ids[row_idx]
        )
        is_candidate = (scores >= self.scores[query_idx, -1]) & ~is_skipped
        if is_candidate.any():
            self._merge(
                query_idx[is_candidate], row_idx[is_candidate], scores[is_candidate]
            )

    def _merge(
        self, query_idx: np.ndarray, row_idx: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new candidates into each query's top k and shrink its search radius accordingly."""
        affected_idx = np.unique(query_idx)
        k = self.goal.k
        all_query_idx = np.append(np.repeat(affected_idx, k), query_idx)
        hit_radii = np.append(
            self.reaches[affected_idx], self._reaches(query_idx, row_idx)
        )
        row_idx = np.append(self.best[affected_idx], row_idx)
        scores = np.append(self.scores[affected_idx], scores)
        order = np.lexsort((self.rows.ids[row_idx], -scores, all_query_idx))
        top_k = order[
            np.searchsorted(all_query_idx[order], affected_idx)[:, None] + np.arange(k)
        ]
        (
            self.best[affected_idx],
            self.scores[affected_idx],
            self.reaches[affected_idx],
        ) = (row_idx[top_k], scores[top_k], hit_radii[top_k])
        self.radii[affected_idx] = np.minimum(
            self.radii[affected_idx], hit_radii[top_k].max(axis=1)
        )

    def _reaches(self, query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the Hamming radius required for each (query, row) pair.

        Angles between unit vectors are measured from the quantizer's centre, where its hyperplanes intersect.
        """
        centred_queries, centred_rows = (
            block.vectors[idx] / block.norms[idx, None] - self.goal.quantizer.centre
            for block, idx in ((self.queries, query_idx), (self.rows, row_idx))
        )
        norms = np.linalg.norm(centred_queries, axis=1) * np.linalg.norm(
            centred_rows, axis=1
        )
        cosines = np.divide(
            (centred_queries * centred_rows).sum(axis=1),
            norms,
            out=np.full(len(norms), -1.0),
            where=norms > 0,
        )
        return np.searchsorted(self.angles_within, np.arccos(np.clip(cosines, -1, 1)))


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("vector", lambda value: value != 0)
    return deduplicate_by_id(df, "vec_id", F.col("vector")).filter(
        is_finite & is_nonzero
    )


def _with_binary_codes(df: DataFrame, quantizer: Quantizer) -> DataFrame:
    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[ColumnArrays]:
        for batch in batches:
            yield [
                quantizer.encode(_l2_normalize(_to_scaled_matrix(batch))).view(np.int64)
            ]

    return add_batch_columns(df, F.col("vector"), encode_partition, "code long")


def _top_k_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Return the top k hits per query with their `rank`. Each task shuffles only its local top k."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert the vectors to a float64 matrix, scaling each row by a power of two.

    The scaling preserves cosines exactly and prevents overflow or underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
