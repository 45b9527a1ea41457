"""A bucketed, merge-on-read Parquet table whose upsert cost scales with the data changed.

Rows are hash-partitioned into buckets on the first key column. An upsert writes only the changed rows, to a new version
directory with one subdirectory per affected bucket. Key lookups scan only the matching buckets, and each bucket is
compacted independently once it has too many parts. A version is committed when its manifest, which lists every bucket's
parts, is in place, so an interrupted write leaves existing rows unchanged. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendrank.errors import MissingDataError
from lendrank.functions.logic import all_of
from lendrank.operators.screening import split_by_key_filter
from lendrank.schemas import Table
from lendrank.sources import files
from lendrank.sources.scratch import estimate_num_partitions
from lendrank.sources.small import create_local_df
from lendrank.sources.tables import Folder

NUM_BUCKETS_CONF = "spark.lendrank.storeBuckets"
MANIFEST_FILENAME = "_manifest.json"
_PART_NAME_PATTERN = re.compile(r"\d{9}-(changes|compacted)")
# Prefiltering scans the base parts twice, which pays off if they are at least this many times the size of the deltas.
_PREFILTER_RATIO = 8


@dataclass(frozen=True)
class _Manifest:
    """A table snapshot: its version name and, for each bucket, the directories that hold its rows, oldest first."""

    version: str
    parts: list[list[str]]
    source_version: str


class KeyedTable:
    """A table with one row per key. Keys may contain nulls and are compared with null-safe equality.

    The first write fixes the number of buckets: `NUM_BUCKETS_CONF` if set, otherwise Spark's default parallelism.
    """

    def __init__(
        self, folder: Folder, table: Table, key: Sequence[str], max_parts: int = 16
    ):
        self.spark = folder.spark
        self.folder = folder
        self.root = folder.child(table.name).root
        self.table = table
        self.key = list(key)
        self.max_parts = max_parts

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.version())

    def version(self) -> str:
        """Return the current version name, which sorts after all earlier versions."""
        return self._manifest().version

    def source_version(self) -> str:
        """For a derived table, return the source table version recorded by the last upsert."""
        return self._manifest().source_version

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return the latest record for each key, optionally pruned to the buckets that the keys in `near` hash to."""
        manifest = self._manifest()
        if not manifest.version:
            raise MissingDataError(f"Nothing has been written to {self.root} yet.")
        if near is None:
            return self._read_buckets(manifest, range(len(manifest.parts)))
        buckets = near.select(self._bucket(manifest)).distinct().collect()
        return self._read_buckets(manifest, [bucket for (bucket,) in buckets])

    def changes_since(self, version: str) -> DataFrame:
        """Return the rows upserted after `version`. A key that changed several times has one row per change."""
        deltas = (
            name
            for name in self._part_names()
            if name > version and name.endswith("changes")
        )
        return self._read_parts(
            (name, bucket)
            for name in deltas
            if self._counts(name)
            for bucket in self._held(name)
        )

    def fill(
        self, df: DataFrame, add_missing_columns: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Bulk load the table, dropping exact duplicates in the same shuffle that partitions the rows by bucket.

        `add_missing_columns` is a row-wise transform that adds the declared columns missing from `df`.
        """
        manifest = self._manifest()
        # Use a multiple of the bucket count so that all rows of a task belong to the same bucket.
        num_tasks = len(manifest.parts) * ceil(
            estimate_num_partitions(df) / len(manifest.parts)
        )
        partitioned_df = df.withColumn(
            "_task", self._share(num_tasks).cast("int")
        ).repartitionById(num_tasks, "_task")
        self._add_part(
            "changes",
            add_missing_columns(partitioned_df.distinct().drop("_task")),
            source_version="",
            is_dealt=True,
        )

    def upsert(self, df: DataFrame, source_version: str = "") -> DataFrame:
        """Upsert rows, at most one per key, and return them read back from storage. Creates the table if needed."""
        manifest = self._add_part("changes", df, source_version)
        if buckets_to_compact := [
            bucket
            for bucket, names in enumerate(manifest.parts)
            if len(names) > self.max_parts
        ]:
            self.compact(buckets_to_compact)
        return self._read_parts(
            (manifest.version, bucket) for bucket in self._held(manifest.version)
        )

    def compact(self, buckets: Collection[int] | None = None) -> None:
        """Merge each given bucket's parts into one, so reads need no join. Defaults to all multi-part buckets."""
        manifest = self._manifest()
        if buckets is None:
            buckets = [
                bucket for bucket, names in enumerate(manifest.parts) if len(names) > 1
            ]
        self._add_part(
            "compacted", self._read_buckets(manifest, buckets), manifest.source_version
        )

    def superseded_paths(self) -> list[str]:
        """Return the directories superseded by compaction.

        Active readers and derived tables may still need them, so deletion is left to the table's owner.
        """
        manifest = self._manifest()
        older_versions = (
            name for name in self._part_names() if name < manifest.version
        )
        parts = (
            (name, bucket) for name in older_versions for bucket in self._held(name)
        )
        active_parts = {
            (name, bucket)
            for bucket, names in enumerate(manifest.parts)
            for name in names
        }
        return [self._path(*part) for part in parts if part not in active_parts]

    def _add_part(
        self, kind: str, df: DataFrame, source_version: str, is_dealt: bool = False
    ) -> _Manifest:
        old_manifest = self._manifest()
        sequence_number = max(
            (int(name.partition("-")[0]) + 1 for name in self._part_names()), default=0
        )
        name = f"{sequence_number:09}-{kind}"
        bucketed_df = df.select(
            *self.table.columns, self._bucket(old_manifest).alias("bucket")
        )
        partitioned_df = (
            bucketed_df if is_dealt else bucketed_df.hint("rebalance", "bucket")
        )
        partitioned_df.write.partitionBy("bucket").parquet(f"{self.root}/{name}")

        parts = list(old_manifest.parts)
        for bucket in self._held(name):
            parts[bucket] = [*parts[bucket], name] if kind == "changes" else [name]
        new_manifest = _Manifest(name, parts, source_version)
        files.write_json(
            self.spark,
            f"{self.root}/{name}/{MANIFEST_FILENAME}.new",
            asdict(new_manifest),
        )
        files.move(
            self.spark,
            f"{self.root}/{name}/{MANIFEST_FILENAME}.new",
            f"{self.root}/{name}/{MANIFEST_FILENAME}",
        )
        return new_manifest

    def _read_buckets(self, manifest: _Manifest, buckets: Collection[int]) -> DataFrame:
        """Merge each bucket's base part (its oldest and largest) with its deltas.

        The base is only filtered; the deltas are deduplicated to the latest record per key.
        """
        base_parts = [
            (name, bucket) for bucket in buckets for name in manifest.parts[bucket][:1]
        ]
        base_df = self._read_parts(base_parts)
        delta_parts = [
            (name, bucket) for bucket in buckets for name in manifest.parts[bucket][1:]
        ]
        if not delta_parts:
            return base_df
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("_file"))
        delta_df = self._read_parts(delta_parts).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        latest_df = (
            delta_df.withColumn("_age", F.row_number().over(newest_first))
            .filter("_age = 1")
            .drop("_file", "_age")
        )
        changed_keys_df = delta_df.select(
            *(F.col(name).alias(f"changed_{name}") for name in self.key)
        )
        join_condition = all_of(
            F.col(name).eqNullSafe(F.col(f"changed_{name}")) for name in self.key
        )
        if self._size_of(base_parts) < _PREFILTER_RATIO * self._size_of(delta_parts):
            return base_df.join(
                changed_keys_df, join_condition, "left_anti"
            ).unionByName(latest_df)
        candidates_df, unchanged_df = split_by_key_filter(
            base_df, delta_df.select(*self.key)
        )
        # Spark would push an anti join below the prefilter, but leaves an outer join in place.
        flagged_df = candidates_df.join(
            changed_keys_df.withColumn("_changed", F.lit(True)), join_condition, "left"
        )
        unmatched_df = flagged_df.filter(F.col("_changed").isNull()).select(
            *base_df.columns
        )
        return unchanged_df.unionByName(unmatched_df).unionByName(latest_df)

    def _size_of(self, parts: Iterable[tuple[str, int]]) -> int:
        return sum(
            files.get_size_bytes(self.spark, self._path(*part)) for part in parts
        )

    def _read_parts(self, parts: Iterable[tuple[str, int]]) -> DataFrame:
        if paths := [self._path(*part) for part in parts]:
            return self.spark.read.schema(self.table.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_local_df(self.spark, [], self.table.schema)

    def _manifest(self) -> _Manifest:
        for name in reversed(self._part_names()):
            if manifest_json := files.read_text(
                self.spark, f"{self.root}/{name}/{MANIFEST_FILENAME}"
            ):
                return _Manifest(**json.loads(manifest_json))
        num_buckets = int(
            self.spark.conf.get(
                NUM_BUCKETS_CONF, str(self.spark.sparkContext.defaultParallelism)
            )
        )
        return _Manifest(
            version="", parts=[[] for _ in range(num_buckets)], source_version=""
        )

    def _bucket(self, manifest: _Manifest) -> Column:
        return self._share(len(manifest.parts))

    def _share(self, num_partitions: int) -> Column:
        bucket_key = F.col(self.key[0]).cast(self.table.schema[self.key[0]].dataType)
        return F.pmod(F.xxhash64(bucket_key), F.lit(num_partitions))

    def _part_names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.root)
            if _PART_NAME_PATTERN.fullmatch(name)
        ]

    def _counts(self, name: str) -> bool:
        return files.exists(self.spark, f"{self.root}/{name}/{MANIFEST_FILENAME}")

    def _held(self, name: str) -> list[int]:
        """Return the IDs of the buckets present in a version directory."""
        entries = files.list_names(self.spark, f"{self.root}/{name}")
        return [
            int(entry.removeprefix("bucket="))
            for entry in entries
            if entry.startswith("bucket=")
        ]

    def _path(self, name: str, bucket: int) -> str:
        return f"{self.root}/{name}/bucket={bucket}"
