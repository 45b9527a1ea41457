"""Intermediate results that outlive a lost executor, kept in the folder named by `spark.checkpoint.dir`."""

import atexit
import shutil
import tempfile
import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from lendrank.errors import SettingsError
from lendrank.session import get_shuffle_partitions

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK_CONF = "spark.lendrank.rowsPerTask"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_DEFAULT_ROWS_PER_TASK = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, registering it with the SparkContext if needed.

    It may be left unset only in local mode, which falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that downstream steps can reuse it with stable partitioning."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Write a large DataFrame to Parquet and read it back, for compression and downstream column pruning."""
    path = new_scratch_path(rows.sparkSession, "columns")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Run `materialize_columnar` with shuffle file cleanup enabled, unless the session explicitly disables it.

    Shuffle files would otherwise stay on disk until the driver runs garbage collection, accumulating across steps.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize_columnar(rows)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_columnar(rows)
    finally:
        conf.unset(SHUFFLE_CLEANUP_CONF)


def repartition_by_row_count(rows: DataFrame, min_rows_per_task: int) -> DataFrame:
    """Materialize a DataFrame and raise its partition count based on row count, ahead of an expensive per-row step.

    Spark sizes partitions by bytes, which would give such a step too little parallelism on narrow rows.
    """
    spark = rows.sparkSession
    materialized_df = materialize(rows)
    max_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    num_partitions = min(materialized_df.count() // min_rows_per_task, max_partitions)
    return (
        materialized_df.repartition(num_partitions)
        if num_partitions > materialized_df.rdd.getNumPartitions()
        else materialized_df
    )


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate how many partitions are needed for each to fit in memory. Triggers a count."""
    rows_per_task = int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(_DEFAULT_ROWS_PER_TASK))
    )
    return max(ceil(rows.count() / rows_per_task), 1)


def _create_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise SettingsError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor of {master} can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="lendrank-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
