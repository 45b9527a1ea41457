"""Start a streaming job on a landing directory, or replay a stored table through one."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lendrank.plans.workspace import Workspace
from lendrank.schemas import Table
from lendrank.sources import files
from lendrank.sources.landing import read_landing_stream
from lendrank.sources.scratch import new_scratch_path

# State grows with the number of customers or transactions seen, so keep it in RocksDB rather than on the executor heap.
_STATE_STORE_CONFS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CONCURRENT_WRITER_CONFS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition: its source table, stream writer factory and result reader."""

    name: str
    source: Table
    writer: Callable[[Workspace, DataFrame], DataStreamWriter]
    result: Callable[[Workspace], DataFrame]


def start(
    job: StreamJob,
    work: Workspace,
    landing_dir: str,
    interval: str | None = None,
    max_files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Start or resume the job on the Parquet files arriving anywhere under `landing_dir`.

    `interval` sets a processing-time trigger, such as '1 minute'. Without it, the query processes all available files
    and stops.
    """
    stream_df = read_landing_stream(
        work.spark, landing_dir, job.source, max_files_per_batch
    )
    writer = job.writer(work, stream_df).option(
        "checkpointLocation", f"{work.output_dir}/progress/{job.name}"
    )
    with _with_default_confs(work.spark, _STATE_STORE_CONFS):
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()


def replay(job: StreamJob, work: Workspace, deliveries: int = 3) -> DataFrame:
    """Replay the job's input table in `deliveries` random batches and return the final result.

    The query stops after processing each batch and resumes from its checkpoint for the next. Use this to test a job
    on historical data before running it against a live landing directory.
    """
    spark = work.spark
    scratch_dir = new_scratch_path(work.spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/landed"
    # Concurrent writers keep one file open per batch, so tasks need not buffer and sort rows by the partition column.
    staging_work = replace(work, spark=_clone_session(spark, _CONCURRENT_WRITER_CONFS))
    source_df = staging_work.inputs.read(job.source)
    batch_id = F.floor(F.rand(work.settings.seed) * deliveries)
    source_df.withColumn("delivery", batch_id).write.partitionBy("delivery").parquet(
        staging_dir
    )
    staged_batches = [
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("delivery=")
    ]
    if not staged_batches:
        staged_batches = ["empty"]
        source_df.write.parquet(f"{staging_dir}/empty")

    # AQE does not resize state partitions, so derive the count from the input rather than use Spark's default of 200.
    num_state_partitions = max(
        source_df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    for index, name in enumerate(staged_batches):
        files.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{index}")
        with _with_default_confs(
            spark, {"spark.sql.shuffle.partitions": str(num_state_partitions)}
        ):
            query = start(job, work, landing_dir)
        query.awaitTermination()
    return job.result(work)


def _clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone the session with config overrides, isolating settings that would break the original's in-flight writes."""
    new_session = spark.newSession()
    for name, value in (
        dict(spark.conf.getAll.items() - new_session.conf.getAll.items()) | settings
    ).items():
        new_session.conf.set(name, value)
    return new_session


@contextmanager
def _with_default_confs(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the configs that are unset in the session, so that a query copies them when it starts."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
