"""Helpers for applying vectorized Python functions to a DataFrame in size-bounded Arrow batches."""

import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 2 << 20

ColumnArrays = Sequence[pa.Array | np.ndarray | Sequence]
"""Column data for one batch: one array per field of the output schema, in schema order."""


def add_batch_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[Iterator[pa.Array]], Iterator[ColumnArrays]],
    schema: str,
) -> DataFrame:
    """Add the columns that `func` computes from each partition's `input_col` batches, replacing any of the same name.

    Only `input_col` is serialized to the Python worker.
    """
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), arrow_schema).to_struct_array()

    # Marked non-deterministic only to stop Spark from evaluating the UDF twice when the result is filtered downstream.
    result_struct = F.arrow_udf(compute_structs, spark_schema).asNondeterministic()(
        input_col
    )
    temp_name = temp_column_name()
    new_columns = {name: F.col(temp_name)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_name, result_struct).withColumns(new_columns).drop(temp_name)
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterator[ColumnArrays]], schema: str
) -> DataFrame:
    """Flat-map `func` over the DataFrame's Arrow batches."""
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's row iterator. Intended for streaming file I/O."""
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row.values()))
            if buffer_bytes >= _DEFAULT_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_rows, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, list[slice]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Repartition by integer keys and call `func` with batches of complete, sorted groups and one slice per group.

    `func` yields output rows. Unlike `applyInArrow`, this processes many small groups in a single batch. The caller
    is responsible for bounding the group size.
    """
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys):
            group_slices = [
                slice(*bounds)
                for bounds in pairwise([*_find_group_starts(batch, keys), len(batch)])
            ]
            if output_rows := list(func(batch, group_slices)):
                yield pa.record_batch(
                    list(zip(*output_rows, strict=True)), arrow_schema
                )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_groups, spark_schema)
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def _prepare_arrow_execution(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Parse a DDL schema into Spark and Arrow schemas, and lower the Arrow batch size unless the session sets it.

    Batches are kept small because intermediate arrays use many times more memory than the input text.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, _DEFAULT_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return [0, *(np.flatnonzero(key_changed) + 1).tolist()]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Align batches to group boundaries by buffering each batch's last group, which may continue in the next."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*buffer, batch])
        last_group_start = _find_group_starts(combined, keys)[-1]
        buffer = [combined.slice(last_group_start)]
        if last_group_start:
            yield combined.slice(0, last_group_start)
    yield from buffer
